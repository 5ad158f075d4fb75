"""Signatures of license texts, license names and rights statements, in order of priority.

Each line gives a label, a keyword that every match contains, and an expression
over lower-case words one space apart.  Sentences that only one license has come
first, then names, then statements that reserve or restrict rights.
"""

NOTICES = [
    # Sentences of license texts.
    ("apache-2.0", "compliance", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", r"this (?:program|file|package) is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", r"this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "prominently", r"must prominently offer all users interacting with it remotely through a computer network"),
    ("gnu-no-warranty", "hope", r"distributed in the hope that it will be useful but without any warranty"),
    ("gnu-all-permissive", "medium", r"copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("gcc-exception", "runtime", r"gcc runtime library exception"),
    ("classpath-exception", "linking", r"linking this library statically or dynamically with other modules"),
    ("bsd-3-clause", "endorse", r"neither the names? of .{1,200}? may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-no-warranty", "contributors", r"this software is provided by the (?:copyright holders|regents|authors?) and contributors as is"),
    ("mit-no-warranty", "warranty", r"the software is provided as is without warranty of any kind express or implied"),
    ("boost-1.0", "organization", r"granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("mpl-2.0", "form is", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "contents", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl", "accompanying", r"this program and the accompanying materials are made available under the terms of the eclipse public license"),
    ("cddl", "contents", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("eupl", "eupl", r"licensed under the eupl (?:version )?1 [12]"),
    ("cc0-1.0", "waived", r"has waived all copyright and related or neighbou?ring rights"),
    ("hpnd", "documentation", r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("libtiff", "sell", r"permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee"),
    ("curl", "notice", r"permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("ssleay", "cryptographic", r"this product includes cryptographic software written by eric young"),
    ("apache-1.1", "foundation", r"this product includes software developed by the apache software foundation"),
    ("bsd-4-clause-uc", "berkeley", r"this product includes software developed by the university of california berkeley"),
    ("php", "php", r"this product includes php software freely available from"),
    ("python-2.0", "licensee", r"psf is making python available to licensee on an as is basis"),
    ("ofl", "font", r"this font software is licensed under the sil open font license"),
    ("ofl-reserved-name", "font", r"with reserved font name"),
    ("ijg", "jpeg", r"this software is based in part on the work of the independent jpeg group"),
    ("freetype", "freetype", r"portions of this software are copyright (?:c )?.{1,60}? the freetype project"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("vim", "charityware", r"vim is charityware"),
    ("fair", "usage", r"usage of the works is permitted provided that this instrument is retained with the works"),
    ("fsf-unlimited", "unlimited", r"the free software foundation gives unlimited permission to copy and or distribute it"),
    ("isc", "disclaims", r"the author disclaims all warranties with regard to this software"),
    ("sqlite-blessing", "forgive", r"may you find forgiveness for yourself and forgive others"),
    ("gutenberg", "gutenberg", r"under the terms of the project gutenberg license"),
    ("gfdl", "invariant", r"with no invariant sections no front cover texts and no back cover texts"),
    ("openpub", "openpub", r"open publication license v?1 0 or later .{0,60}?openpub"),
    ("nist-pd", "institute", r"this software was developed (?:at|by employees of) the national institute of standards and technology"),
    ("us-government-work", "government", r"(?:is a|as a) work of the (?:united states|u s|us) government"),
    ("sspl", "service", r"if you make the functionality of the program or a modified version available to third parties as a service"),
    ("commons-clause", "condition", r"commons clause license condition"),
    # Names of software licenses.
    ("0bsd", "zero", r"(?:bsd )?zero clause (?:bsd )?licen[cs]e"),
    ("bsd-clear", "clear", r"clear bsd licen[cs]e|bsd 3 clause clear"),
    ("bsd-patent", "patent", r"bsd (?:2 clause )?plus patent(?: licen[cs]e)?"),
    ("mit-0", "attribution", r"mit no attribution(?: licen[cs]e)?"),
    ("mit", "expat", r"(?:the )?expat licen[cs]e"),
    ("x11", "x11", r"(?:the )?x11 licen[cs]e"),
    ("isc", "isc", r"(?:the )?isc licen[cs]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[cs]e"),
    ("bittorrent", "bittorrent", r"bittorrent open source licen[cs]e"),
    ("blueoak-1.0.0", "oak", r"blue oak model licen[cs]e"),
    ("ecl-2.0", "educational", r"educational community licen[cs]e"),
    ("apsl", "apple", r"apple public source licen[cs]e"),
    ("artistic-perl", "perl", r"(?:under )?the same terms as perl(?: itself)?"),
    ("artistic", "artistic", r"(?:the )?(?:clarified )?artistic licen[cs]e"),
    ("cecill-b", "cecill", r"cecill b(?: licen[cs]e)?"),
    ("cecill-c", "cecill", r"cecill c(?: licen[cs]e)?"),
    ("cecill", "cecill", r"cecill(?: free software)? licen[cs]e(?: agreement)?"),
    ("cpal-1.0", "attribution", r"common public attribution licen[cs]e"),
    ("cua-opl", "cua", r"cua office public licen[cs]e"),
    ("ipl-1.0", "ibm", r"ibm public licen[cs]e"),
    ("intel", "intel", r"intel (?:open source|simplified software) licen[cs]e"),
    ("lucent", "lucent", r"lucent public licen[cs]e"),
    ("nokia", "nokia", r"nokia open source licen[cs]e"),
    ("npl", "netscape", r"netscape public licen[cs]e"),
    ("nosl", "netizen", r"netizen open source licen[cs]e"),
    ("nasa-1.3", "nasa", r"nasa open source agreement"),
    ("nposl", "profit", r"non profit open software licen[cs]e"),
    ("oclc", "oclc", r"oclc research public licen[cs]e"),
    ("openldap", "openldap", r"openldap public licen[cs]e"),
    ("qpl", "public li", r"(?:the )?(?:q public licen[cs]e|qt public licen[cs]e)"),
    ("rpl", "reciprocal", r"reciprocal public licen[cs]e"),
    ("rpsl", "realnetworks", r"realnetworks public source licen[cs]e"),
    ("ruby", "ruby", r"(?:the )?ruby licen[cs]e|same terms as ruby"),
    ("sissl", "industry", r"sun industry standards source licen[cs]e"),
    ("spl", "sun", r"sun public licen[cs]e"),
    ("sleepycat", "sleepycat", r"(?:the )?sleepycat licen[cs]e"),
    ("sugarcrm", "sugarcrm", r"sugarcrm public licen[cs]e"),
    ("tcl", "tcl", r"tcl tk licen[cs]e"),
    ("upl-1.0", "universal", r"universal permissive licen[cs]e"),
    ("vim", "vim", r"(?:the )?vim licen[cs]e"),
    ("w3c", "w3c", r"w3c software (?:notice and )?(?:and document )?licen[cs]e"),
    ("wxwindows", "wxwindows", r"wxwindows (?:library )?licen[cs]e"),
    ("zpl", "zope", r"zope public licen[cs]e"),
    ("mulan", "mulan", r"mulan (?:psl|permissive software licen[cs]e)"),
    ("ogtsl", "open group", r"open group test suite licen[cs]e"),
    ("motosoto", "motosoto", r"motosoto open source licen[cs]e"),
    ("jabber", "jabber", r"jabber open source licen[cs]e"),
    ("watcom", "watcom", r"sybase open watcom public licen[cs]e"),
    ("entessa", "entessa", r"entessa public licen[cs]e"),
    ("frameworx", "frameworx", r"frameworx (?:open )?licen[cs]e"),
    ("eiffel", "eiffel", r"eiffel forum licen[cs]e"),
    ("erlang", "erlang", r"erlang public licen[cs]e"),
    ("imagemagick", "imagemagick", r"imagemagick licen[cs]e"),
    ("libpng", "libpng", r"(?:the )?libpng licen[cs]e"),
    ("info-zip", "info zip", r"info zip licen[cs]e"),
    ("unicode", "unicode", r"unicode (?:licen[cs]e|terms of use)"),
    ("icu", "icu", r"icu licen[cs]e"),
    ("lppl", "latex", r"latex project public licen[cs]e"),
    ("hippocratic", "hippocratic", r"hippocratic licen[cs]e"),
    ("parity", "parity", r"parity public licen[cs]e"),
    ("polyform", "polyform", r"polyform (?:noncommercial|small business|shield|strict|perimeter|free trial) licen[cs]e"),
    ("confluent", "confluent", r"confluent community licen[cs]e"),
    ("redis-source", "redis", r"redis source available licen[cs]e"),
    ("functional-source", "functional", r"functional source licen[cs]e"),
    ("fair-source", "fair", r"fair source licen[cs]e"),
    ("jrl", "java", r"java research licen[cs]e"),
    ("binary-code", "binary", r"(?:sun microsystems |oracle )?binary code licen[cs]e agreement"),
    ("eula", "end user", r"end user licen[cs]e agreement"),
    # Names of licenses for data, models, fonts, texts and hardware.
    ("ogl-uk", "government", r"open government licen[cs]e(?: v?(?:ersion )?[123] 0)?"),
    ("ogl-canada", "canada", r"open government licen[cs]e canada"),
    ("etalab", "ouverte", r"licence ouverte"),
    ("dl-de-by", "datenlizenz", r"datenlizenz deutschland namensnennung"),
    ("dl-de-zero", "datenlizenz", r"datenlizenz deutschland zero"),
    ("iodl", "italian", r"italian open data licen[cs]e"),
    ("nlod", "norwegian", r"norwegian licen[cs]e for open government data"),
    ("cdla-permissive", "permissive", r"community data licen[cs]e agreement permissive"),
    ("cdla-sharing", "sharing", r"community data licen[cs]e agreement sharing"),
    ("openrail", "responsible", r"(?:open )?responsible ai licen[cs]e"),
    ("openrail", "openrail", r"(?:creativeml |bigcode |bigscience )?openrail(?: m)?(?: licen[cs]e)?"),
    ("llama", "llama", r"llama (?:[0-9] )*community licen[cs]e(?: agreement)?"),
    ("cern-ohl", "cern", r"cern open hardware licen[cs]e"),
    ("tapr-ohl", "tapr", r"tapr open hardware licen[cs]e"),
    ("solderpad", "solderpad", r"solderpad hardware licen[cs]e"),
    ("free-art", "art li", r"free art licen[cs]e|licence art libre"),
    ("design-science", "science", r"design science licen[cs]e"),
    ("open-game", "game", r"open game licen[cs]e"),
    ("open-publication", "publication", r"open publication licen[cs]e"),
    ("open-content", "open content", r"open content licen[cs]e"),
    ("ubuntu-font", "ubuntu", r"ubuntu font licen[cs]e"),
    ("bitstream-vera", "vera", r"bitstream vera (?:fonts? )?copyright"),
    ("arphic", "arphic", r"arphic public licen[cs]e"),
    ("gust-font", "gust", r"gust font licen[cs]e"),
    ("cc-pd-mark", "domain mark", r"public domain mark(?: 1 0)?"),
    ("cc-sampling", "sampling", r"creative commons sampling(?: plus)?(?: 1 0)?"),
    ("cc-devnations", "developing", r"creative commons developing nations(?: licen[cs]e)?"),
    ("rf-stock", "royalty", r"royalty free licen[cs]e"),
    ("crown", "crown", r"crown copyright"),
    # Statements that reserve, restrict or grant rights.
    ("some-reserved", "rights", r"some rights reserved"),
    ("no-reserved", "rights", r"no rights reserved"),
    ("copyleft", "copyleft", r"copyleft"),
    ("with-permission", "permission", r"(?:re)?(?:printed|produced|used|published|posted) (?:here )?(?:with|by) (?:the )?(?:kind )?permission"),
    ("no-unauthorised", "unauthori", r"unauthori[sz]ed (?:use|copying|reproduction|duplication|distribution)(?: .{1,80}?)? (?:is|are) (?:strictly )?prohibited"),
    ("no-redistribution", "redistributed", r"may not be published broadcast rewritten or redistributed"),
    ("prior-consent", "without", r"without (?:the )?(?:express |prior |written )+(?:permission|consent)"),
    ("personal-use", "personal", r"for (?:your )?personal (?:and |or )?(?:non ?commercial )?use only"),
    ("non-commercial", "commercial", r"(?:for )?non ?commercial (?:use|purposes) only"),
    ("educational-use", "educational", r"for educational (?:use|purposes) only"),
    ("internal-use", "internal", r"for internal use only"),
    ("editorial-use", "editorial", r"(?:for )?editorial use only"),
    ("no-derivatives", "derivative", r"(?:may not|do not|not) (?:create|make|prepare) derivative works"),
    ("no-scraping", "scrap", r"scraping(?: .{1,60}?)? (?:is|are) (?:strictly )?prohibited"),
    ("no-training", "train", r"(?:may not|not) be used to train (?:artificial intelligence|ai|machine learning|language models?)"),
    ("trademark", "trademark", r"(?:is a|are) (?:registered )?trademarks? of"),
    ("patent-pending", "pending", r"patents? pending"),
    ("trade-secret", "secret", r"(?:contains|constitutes?) trade secrets?"),
    ("dmca", "millennium", r"digital millennium copyright act"),
    ("fair-use", "fair", r"(?:under|constitutes?) (?:the )?fair (?:use|dealing)"),
    ("protected", "protected", r"protected by (?:international )?copyright (?:law|laws|treaties)"),
    # "All rights reserved" in other languages.
    ("reserved", "riservati", r"tutti i diritti (?:sono )?riservati"),
    ("reserved", "direitos", r"todos os direitos (?:s[ãa]o )?reservados"),
    ("reserved", "reserves", r"tous droits reserves"),
    ("reserved", "drets", r"tots els drets reservats"),
    ("reserved", "voorbehouden", r"alle rechten voorbehouden"),
    ("reserved", "forbeholdt", r"alle rettigheter forbeholdt"),
    ("reserved", "forbeholdes", r"alle rettigheder forbeholdes"),
    ("reserved", "rättigheter", r"alla rättigheter (?:är )?(?:förbehållna|reserverade)"),
    ("reserved", "oikeudet", r"kaikki oikeudet pidätetään"),
    ("reserved", "prawa", r"wszelkie prawa zastrzeżone"),
    ("reserved", "práva", r"(?:všechna práva vyhrazena|všetky práva vyhradené)"),
    ("reserved", "jog", r"minden jog fenntartva"),
    ("reserved", "drepturile", r"toate drepturile (?:sunt )?rezervate"),
    ("reserved", "pravice", r"vse pravice pridržane"),
    ("reserved", "prava", r"sva prava (?:su )?(?:pridržana|zadržana)"),
    ("reserved", "права", r"(?:В|в)се права защищены"),
    ("reserved", "права", r"(?:У|у)сі права захищено"),
    ("reserved", "запазени", r"(?:В|в)сички права запазени"),
    ("reserved", "saklıdır", r"(?:tüm hakları|her hakkı) saklıdır"),
    ("reserved", "δικαιώματος", r"με επιφύλαξη παντός δικαιώματος"),
    ("reserved", "dilindungi", r"hak cipta dilindungi(?: undang undang)?"),
    ("reserved", "版权所有", r"[^ ]*版权所有[^ ]*"),
    ("reserved", "無断転載", r"[^ ]*無断転載[^ ]*"),
    ("reserved", "الحقوق", r"جميع الحقوق محفوظة"),
]
