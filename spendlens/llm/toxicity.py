"""Toxicity scores from a learned lexicon, misspellings and context.

The lexicon holds the words and word beginnings that labelled toxic documents
use and clean ones do not.  Every word of a text is looked up with
:class:`spendlens.llm.fuzzy_lexicon.FuzzyLexicon`, which also finds misspelled
terms.  The words around a hit tell whether it is quoted (quotation marks and
reporting words) or meant (addressing someone).  A small logistic regression
turns the four kinds of hits into a probability.
"""

import json
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.fuzzy_lexicon import PREFIX, FuzzyLexicon
from spendlens.llm.ngram_classifier import bounded_sample
from spendlens.llm.storage import saved

TRAINING_ROWS = 20_000
TELLING = 20
STEMS = (4, 5, 6, 7, 8)
CONTEXT_WORDS = 8
REMEMBERED = 500_000

WORD = re.compile(r"\w+")
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
# Words that introduce someone else's words, and words that address the reader.
REPORTING = frozenset("said says wrote writes called quoted quote reported dijo escribió dit écrit appelé sagte schrieb nannte".split())
ADDRESSING = frozenset("you your youre ur tú eres usted tu es vous êtes du bist ihr seid".split())


@dataclass
class ToxicityModel:
    """Lexicon, clean words that resemble a term, the weights of the hits, and beginnings of terms that clean words resemble but for the first letter."""

    terms: list[str]
    exceptions: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array([1.5, 1.0, 0.2, 0.1, -3.0]))
    crowded: frozenset[str] = frozenset()

    def __post_init__(self):
        self._lexicon, self._seen, self._pieces = FuzzyLexicon(self.terms), {}, set()

    def __reduce__(self):
        return ToxicityModel, (self.terms, self.exceptions, self.weights, self.crowded)

    def _find(self, word: str) -> tuple[int, str] | None:
        if word not in self._seen:
            if len(self._seen) >= REMEMBERED:
                self._seen.clear()
            found = self._lexicon.find(word)
            clean = found and found[0] and (word in self.exceptions or (word[0] != found[1][0] and found[1][: STEMS[0]] in self.crowded))
            self._seen[word] = None if clean else found
        return self._seen[word]

    def _clean(self, text: str) -> bool:
        """Whether no word is a hit; pieces between white space are judged once and remembered."""
        new = set(text.split()) - self._pieces
        if len(self._pieces) >= REMEMBERED:
            self._pieces.clear()
        held = {piece for piece in new if any(map(self._find, WORD.findall(piece)))}
        self._pieces |= new - held
        return not held

    def hits(self, text: str | None) -> list[dict]:
        """Every lexicon hit of the whole text: ``start``, ``word``, ``term``, ``edits`` and ``quoted``."""
        text = (text or "").lower()
        if self._clean(text):
            return []
        words = list(WORD.finditer(text))
        out = []
        for i, word in enumerate(words):
            if found := self._find(word[0]):
                around = words[max(0, i - CONTEXT_WORDS) : i + CONTEXT_WORDS + 1]
                quoted = _quoted(text, word.start(), word.end(), around)
                out.append({"start": word.start(), "word": word[0], "term": found[1], "edits": found[0], "quoted": quoted})
        return out

    def score(self, hits: list[dict]) -> float:
        """Probability that a text with these hits is toxic."""
        return float(1 / (1 + math.exp(-float(self.weights @ np.append(_kinds(hits), 1)))))


def _quoted(text: str, start: int, end: int, around: list[re.Match]) -> bool:
    before, after = text[around[0].start() : start], text[end : around[-1].end() + 1]
    marks = any(c in OPENING for c in before) and any(c in CLOSING for c in after)
    near = {word[0] for word in around}
    return 2 * marks + bool(near & REPORTING) - bool(near & ADDRESSING) >= 2


def _kinds(hits: list[dict]) -> np.ndarray:
    """Log counts of exact and misspelled terms, meant and quoted."""
    counts = np.zeros(4)
    for kind in {(hit["word"], 2 * hit["quoted"] + (hit["edits"] > 0)) for hit in hits}:
        counts[kind[1]] += 1
    return np.log1p(counts)


def _terms(text: str | None) -> set[str]:
    words = {word for word in WORD.findall((text or "").lower()) if len(word) > 2}
    return words | {word[:n] + PREFIX for word in words for n in STEMS if len(word) > n}


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", id: str = "doc_id", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most about ``rows`` labelled documents; NULL labels are left out.

    A term enters the lexicon if toxic texts use it far more than clean ones
    and chance does not explain it.  Repeated rows and near copies count once.
    Without toxic examples, as with empty tables, the lexicon is empty and every score is low.
    Texts are read whole, however long.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(id).alias("_id")).agg(F.max(label).cast("int").alias("_label"))
    known = bounded_sample(known, "_id", rows)
    sample = docs.select(F.col(text).alias("text"), F.col(id).alias("_id")).join(F.broadcast(known), "_id").select("text", F.col("_label").alias("label"))
    varied = saved(_without_near_copies(sample), "toxicity-sample")
    totals = {row["label"]: row["count"] for row in varied.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return ToxicityModel([])
    found = saved(_documents_with(varied.where("label = 1"), None), "toxicity-terms")
    # Of all terms less than one may pass by chance, so one in too few texts cannot.
    chance, doubt = toxic / (toxic + clean + 1), math.log(found.count() + 1)
    used = {row["term"]: row["n"] for row in found.where(F.col("n") * -math.log(chance) >= doubt).collect()}
    elsewhere = {row["term"]: row["n"] for row in _documents_with(varied.where("label = 0"), frozenset(used)).collect()}
    telling = [
        t for t, n in used.items()
        if n * (clean + 1) > TELLING * toxic * (elsewhere.get(t, 0) + 0.5) and _surprise(n, elsewhere.get(t, 0), chance) >= doubt
    ]
    terms = widest_terms({t: used[t] for t in sorted(telling, key=lambda t: (-used[t], t))})
    model = ToxicityModel(terms)

    def find(batches):
        for batch in batches:
            hits = [json.dumps(model.hits(text)) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"label": batch.column(1), "hits": hits})

    rows = sample.mapInArrow(find, "label int, hits string").collect()
    examples = [(row["label"], json.loads(row["hits"])) for row in rows]

    def common(keys) -> set:
        """Those of the ``keys`` of hits that the whole sample shows to be as common in clean documents."""
        seen = {0: Counter(), 1: Counter()}
        for label, hits in examples:
            seen[label].update({key for hit in hits for key in keys(hit)})
        return {key for key, n in seen[0].items() if n > 1 and n * toxic * TELLING > (seen[1][key] + 0.5) * clean}

    # Such terms go, and such words that resemble one.
    dropped = common(lambda hit: [hit["word"]] if hit["edits"] else [hit["word"], (hit["term"],)])
    examples = [(label, [hit for hit in hits if (hit["word"] if hit["edits"] else (hit["term"],)) not in dropped]) for label, hits in examples]
    # Rare clean words are not common one by one, but may crowd around a term and its inflections.
    other_first = lambda hit: [hit["term"][: STEMS[0]]] if hit["word"][0] != hit["term"][0] else []
    crowded = common(other_first)
    examples = [(label, [hit for hit in hits if not crowded.intersection(other_first(hit))]) for label, hits in examples]
    weights = _weigh(np.array([_kinds(hits) for _, hits in examples]).reshape(-1, 4), np.array([label for label, _ in examples]))
    return ToxicityModel([t for t in terms if (t,) not in dropped], frozenset(w for w in dropped if isinstance(w, str)), weights, frozenset(crowded))


def _surprise(toxic: int, clean: int, chance: float) -> float:
    """Least negative log of the odds that a term shared out by ``chance`` falls on so many toxic texts (Chernoff's bound)."""
    share = toxic / (toxic + clean)
    if share <= chance:
        return 0.0
    rest = (1 - share) * math.log((1 - share) / (1 - chance)) if share < 1 else 0.0
    return (toxic + clean) * (share * math.log(share / chance) + rest)


def _without_near_copies(sample: DataFrame) -> DataFrame:
    """One of the texts of a label that share much, since copies of one text would make its every word look toxic.

    Two texts have the same least hash of their five-word passages as often as
    they share passages: half-equal texts pass all the independent hashes in 1
    of 16 cases, texts with a few common words nearly always.
    """
    # A column of its own, so that the text is split once and not for each passage.
    sample = sample.withColumn("words", F.split(F.lower("text"), r"\s+"))
    last = F.greatest(F.size("words") - 4, F.lit(1))
    sample = sample.withColumn("passages", F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("words", i, 5))))
    least = {f"least{i}": F.array_min(F.transform("passages", lambda passage, i=i: F.xxhash64(passage, F.lit(i)))) for i in range(4)}
    sample = sample.withColumns(least).drop("words", "passages")
    for name in least:
        # The least text stays, so that every run learns from the same ones.
        row = F.min(F.struct("text", *(c for c in least if c != name))).alias("row")
        sample = sample.groupBy("label", name).agg(row).select("label", name, "row.*")
    return sample.select("text", "label")


def _documents_with(sample: DataFrame, wanted: frozenset | None) -> DataFrame:
    """Number of distinct texts that use each term, over ``wanted`` terms if given."""

    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                terms = _terms(text)
                found.update(terms if wanted is None else terms & wanted)
        yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    return sample.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def widest_terms(used: dict[str, int]) -> list[str]:
    """Drop beginnings that stand for one longer term; words stay beside their beginning, for their own misspellings."""
    stems = {}
    for term in used:
        for n in STEMS:
            if len(term.removesuffix(PREFIX)) > n or (len(term) == n and not term.endswith(PREFIX)):
                stem = term[:n] + PREFIX
                stems[stem] = max(stems.get(stem, 0), used[term])
    return [t for t in used if not t.endswith(PREFIX) or used[t] > 1.3 * stems.get(t, 0)]


def _weigh(kinds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps.

    Labelled text seldom misspells or quotes its terms, so each toxic example
    also counts once with its terms misspelled (still toxic) and once with
    them quoted (not toxic).
    """
    toxic = kinds[(labels == 1) & (kinds.sum(axis=1) > 0)]
    moved = np.zeros_like(toxic)
    misspelled, quoted = moved.copy(), moved.copy()
    misspelled[:, 1], quoted[:, 2] = toxic.max(axis=1), toxic.max(axis=1)
    x = np.vstack([kinds, misspelled, quoted])
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.concatenate([labels, np.ones(len(toxic)), np.zeros(len(toxic))])
    weight = np.concatenate([np.ones(len(kinds)), np.full(2 * len(toxic), 0.5)])
    w, ridge = np.zeros(5), np.diag([0.1, 0.1, 0.1, 0.1, 0.01])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge @ w
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, slope)
        w = w - step * min(1, 5 / max(np.abs(step).max(), 1e-9))
    return w


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``hits`` of a text column; NULL counts as empty."""
    hit = "start int, word string, term string, edits int, quoted boolean"

    @F.arrow_udf(f"score double, hits array<struct<{hit.replace(' ', ':').replace(',:', ', ')}>>")
    def of(texts: pa.Array) -> pa.Array:
        found = [model.hits(text) for text in texts.to_pylist()]
        kind = pa.struct({"start": pa.int32(), "word": pa.string(), "term": pa.string(), "edits": pa.int32(), "quoted": pa.bool_()})
        scores = pa.array([model.score(hits) for hits in found], pa.float64())
        return pa.StructArray.from_arrays([scores, pa.array(found, pa.list_(kind))], ["score", "hits"])

    return of(text)
