"""What the ready-made corpus jobs return, against plain Python over small tables; all texts are made up for the tests."""

import base64
import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from spendlens.llm import jobs
from spendlens.llm.chat_format import SEPARATOR, format_chats, learned_text, read_turns

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text: str) -> str:
    """Lower case for A-Z alone."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def held_out(doc_id: int, folds: int, fold: int) -> bool:
    return crc32(str(doc_id).encode()) % folds == fold


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdeÉé中😀XY.,", k=rng.randint(1, 7))) for _ in range(300)]
    made = {i: rng.choice([" ", "\n", "  "]).join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 200]))) for i in range(120)}
    return made | {200: made[3], 201: made[3], 202: None, 203: "", 204: " \t", 205: made[9] + " end", 206: " ".join(rng.choices(vocabulary, k=20_000))}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, i % 2) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(i, f"http://a.example/{i}", text) for i, text in texts.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{folder}/pages.parquet")
    return folder


def test_exact_copies(spark, tables, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in jobs.exact_copies(spark, tables).collect()} == expected


def test_fingerprints_and_components(spark, tables, texts):
    prints = {}
    for i, text in texts.items():
        words = WORD.findall(lowered(text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    component = {i: i for i in texts}
    for _ in texts:
        before = dict(component)
        for a in texts:
            component[a] = min(component[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 3)
        if component == before:
            break
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_copies(spark, tables).collect()}
    assert found == {i: (f"{prints[i]:016x}", component[i]) for i in texts}


def test_packed_pieces_rebuild_every_document(spark, tables, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.vocabulary_file())
    pieces = defaultdict(list)
    for r in jobs.packed_documents(spark, tables).collect():
        pieces[r.doc_id].append(r)
    assert pieces.keys() == texts.keys()
    for i, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)


def test_classifier_folds_and_predictions(spark, tables, texts):
    for job, folds, fold in ((jobs.quality_scores, 3, 1), (jobs.toxicity_scores, 5, 0)):
        rows = job(spark, tables).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: held_out(i, folds, fold) for i in texts} and len(rows) == len(texts)
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_language_model_base_scores(spark, tables, texts):
    # None stands for the end of a text.
    tokens = {i: [*WORD.findall(lowered(text or "")), None] for i, text in texts.items()}
    counts = Counter(t for i, own in tokens.items() if not held_out(i, 7, 2) for t in own)
    total, kinds = counts.total(), len(counts)
    rows = jobs.language_model_scores(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(r.doc_id, 7, 2), len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in own))
        assert r.score < 0


def test_archived_pages(spark, tables, texts):
    latest = {text or "": i for i, text in sorted(texts.items())}
    expected = {}
    for i, text in texts.items():
        payload, original = (text or "").encode(), latest[text or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[i] = (len(payload), digest, *(("response", None) if i == original else ("revisit", original)), f"http://a.example/{i}")
    assert {r.page_id: tuple(r)[1:] for r in jobs.archived_pages(spark, tables).collect()} == expected


def test_random_chats_read_back(spark):
    rng = random.Random(12)
    pieces = ["<|im_start|>", "<|im_end|>", "<|im_end|>\n", SEPARATOR, "<|", "<|/", "/", "n", "<|n", "\n", "assistant", "é😀", " ", ""]
    turns = [(c, t, rng.choice(["user", "assistant", "system"]), "".join(rng.choices(pieces, k=rng.randint(0, 9)))) for c in range(80) for t in range(rng.randint(1, 9))]
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(4))
    rows = chats.select("conv_id", read_turns(chats.formatted).alias("turns"), learned_text(chats.segments).alias("learned")).collect()
    assert len(rows) == 80
    for r in rows:
        own = [(role, text) for c, _, role, text in turns if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")
