"""Packing, sharding, scans and transcripts: round trips and cases built here."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from joinloom.llm.binary_output import best_fit_decreasing, packed_matrix
from joinloom.llm.licenses import NOTICES, find_licences
from joinloom.llm.packing import nonnegative_least_squares, pack, pack_documents
from joinloom.llm.secret_scan import find_secrets, redact
from joinloom.llm.sharding import balanced_shards
from joinloom.llm.tokens import Piece, WordEncoder, read_vocabulary
from joinloom.llm.transcripts import fit_turns, format_transcripts, parse, render

TEXTS = [None, "", " ", "Hello, world... it's 42 o'clock!", "ΑΣ Été naïve x_y a b\tc\n\n<|endoftext|> d,.; ***", "long words " * 3000, "İstanbul ΣΑΣ ǅ ﬁn Å ẞ 中文 ª हिन्दी"]
SCHEMA = "doc_id long, text string, ids string, shard string"


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def docs(spark):
    texts = TEXTS + [f"text number {k} " * (k % 37) for k in range(200)]
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def expected(docs, vocabulary):
    whole = Tokenizer.from_str(vocabulary)
    return {r["doc_id"]: whole.encode(r["text"] or "", add_special_tokens=False).ids for r in docs.collect()}


def test_encoder_equals_whole_texts(vocabulary):
    whole = Tokenizer.from_str(vocabulary)
    for text, ids in zip(TEXTS, WordEncoder(vocabulary).encode(TEXTS), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_encoder_takes_part_of_a_column(vocabulary):
    encoder = WordEncoder(vocabulary)
    column = pa.array(["left out", *TEXTS, "left out"])
    assert encoder.encode(column.slice(1, len(TEXTS))) == encoder.encode(TEXTS)
    assert encoder.encode(column.slice(0, 0)) == []


def test_pieces_restore_every_document(docs, expected, vocabulary):
    rows = pack_documents(docs, vocabulary, block_tokens=20_000).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["length"] * 4 == len(r["ids"]) and r["doc_tokens"] == len(expected[r["doc_id"]]) + 1
    for doc_id, ids in expected.items():
        assert np.frombuffer(b"".join(p for _, p in sorted(pieces[doc_id])), "<u4").tolist() == [*ids, 1]
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack_documents(docs.limit(0), vocabulary).count() == 0


def test_packers_leave_little_room():
    random = np.random.default_rng(2)
    lengths = np.minimum(2048, random.lognormal(5.5, 1.0, 3000).astype(int) + 1).tolist()
    pieces = [Piece(i, 0, n, b"\1\0\0\0" * n) for i, n in enumerate(lengths)]
    least = -(-sum(lengths) // 2048)
    solved = pack(list(pieces))
    assert len(solved) == least and sum(p.length for s in solved for p in s) == sum(lengths)
    fitted = best_fit_decreasing(pieces)
    assert len(fitted) <= 1.01 * least + 1
    assert Counter(p.doc_id for s in fitted for p in s) == Counter(range(3000))
    assert all(sum(p.length for p in s) <= 2048 for s in solved + fitted)


def test_least_squares_finds_a_nonnegative_solution():
    random = np.random.default_rng(3)
    a, x = random.integers(0, 4, (12, 40)).astype(float), np.zeros(40)
    x[[3, 9, 20]] = 5, 2, 7
    found = nonnegative_least_squares(a, a @ x)
    assert (found >= 0).all() and np.allclose(a @ found, a @ x, atol=1e-6)


def test_matrix_rows_restore_every_document(docs, expected, vocabulary):
    restored = defaultdict(dict)
    for row in packed_matrix(docs, vocabulary).collect():
        ids, places = np.frombuffer(row["input_ids"], "<u4"), np.frombuffer(row["position_ids"], "<u4")
        assert len(ids) == len(places) == 2048
        for k, (doc_id, start) in enumerate(zip(row["doc_ids"], row["starts"], strict=True)):
            a, b = row["cu_seqlens"][k : k + 2]
            assert places[a:b].tolist() == list(range(b - a))
            restored[doc_id][start] = ids[a:b].tolist()
    for doc_id, ids in expected.items():
        assert sum((part for _, part in sorted(restored[doc_id].items())), []) == [*ids, 49407]


def test_shards_are_balanced_and_gapless_with_one_huge_group_of_copies(spark):
    texts = ["the same text"] * 700 + [f"text {k} " * (k % 20) for k in range(1300)] + [None, ""]
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], SCHEMA)
    rows = balanced_shards(docs, shards=8).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values())
    assert balanced_shards(docs.limit(0)).count() == 0


def test_secrets_are_told_from_other_long_values(spark):
    # All credentials, card numbers and checksums here are made up for this test.
    def value(k, n):
        return "".join(f"{zlib.crc32(f'{k}-{j}'.encode()):08x}" for j in range(5))[:n]

    texts = [f'some words token = "{value(k, 40)}" more' for k in range(30)]
    texts += [f"paid with {10**15 + k * 7919} today" for k in range(30)]
    texts += [f"checksum sha1 {value(1000 + k, 40)} of the file" for k in range(30)]
    texts += [None, "", "no candidates at all", *(f"API_KEY={value(2000 + k, 32)}" for k in range(10))]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = find_secrets(docs)
    assert {r["doc_id"] for r in found.where("is_secret").collect()} == {*range(30), *range(93, 103)}
    clean = {r["doc_id"]: r["text"] for r in redact(docs, found).collect()}
    assert clean[0] == 'some words token = "<secret>" more' and clean[93] == "API_KEY=<secret>"
    assert all(clean[i] == texts[i] for i in range(30, 93))
    assert find_secrets(docs.limit(0)).count() == 0
    assert find_secrets(docs.limit(3)).where("is_secret").count() == 3


def test_any_value_assigned_to_a_credential_is_judged(spark):
    # All credentials here are made up for this test.
    secret = {
        'the login\nhas password = "Winter-2024!" set': "Winter-2024!",
        "passwd=correcthorsebatterystaple.": "correcthorsebatterystaple",
        "now pwd: 'four  plain words here' ok": "four  plain words here",
        "then use api_key => k3y\\E$1x, and k3y\\E$1x again": "k3y\\E$1x",
    }
    other = ["The secret: patience, and patience again.", "Author: Johanna", "password = None", "max_tokens: 4096", "token = read(7)"]
    texts = [*secret, *other]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = find_secrets(docs)
    kept = {r["doc_id"]: (r["candidate"], r["word_number"]) for r in found.where("is_secret").collect()}
    assert kept == {i: (s, n) for i, (s, n) in enumerate(zip(secret.values(), [5, 0, 2, 4], strict=True))}
    clean = {r["doc_id"]: r["text"] for r in redact(docs, found).collect()}
    assert clean[0] == 'the login\nhas password = "<secret>" set' and clean[3] == "then use api_key => <secret>, and <secret> again"
    assert all(s not in clean[i] for i, s in enumerate(secret.values()))
    assert all(clean[i] == texts[i] for i in range(len(secret), len(texts)))


def test_secrets_without_an_assignment_are_told_from_checksums(spark):
    # All tokens and checksums are made up for this test.
    draw = np.random.default_rng(8)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))

    def value(size: int, choice=letters) -> str:
        return "7" + "".join(draw.choice(choice, size - 1))

    texts = [f'set api_key = "{value(36)}" here' for _ in range(30)]
    texts += [f"the file has checksum {value(40, letters[:6])} as listed" for _ in range(30)]
    texts += [f"see docs/static/page/{k}/index-{k}/image-version-file-{k}.html there" for k in range(30)]
    plain = [f"she wrote ghp_{value(36)} into the chat" for _ in range(5)]
    hashes = [f"compare the sha256 {value(40, letters[:6])} of both" for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts + plain + hashes)), "doc_id long, text string")
    spark.range(1).observe(Observation("rows"), F.count("*").alias("n")).collect()  # must not get in the way of judging
    assert {r["doc_id"] for r in find_secrets(docs).where("is_secret").collect()} == {*range(30), *range(90, 95)}


def test_secrets_are_removed_from_documents_without_an_id(spark):
    # The credential is made up for this test.
    texts = [(None, 'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0"'), (None, "nothing here"), (1, "nor here")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts], SCHEMA)
    clean = [(r["doc_id"], r["text"]) for r in redact(docs, find_secrets(docs)).collect()]
    assert sorted(clean, key=str) == sorted([(None, 'token = "<secret>"'), *texts[1:]], key=str)


def test_licences_by_paragraph(spark):
    texts = [
        "Plain text about the work of the day.\nReleased under the MIT License.",
        "Licensed under the Apache License, version 2.0",
        "Licensed under CC BY-NC 3.0.\nThis work is licensed under the GNU General Public License, version 2.",
        "The license of this and that is in the source.",
        "We source use and permission of the day.",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {(r["doc_id"], r["paragraph"]): r["family"] for r in find_licences(docs).collect()}
    sure = {k: v for k, v in found.items() if v != "unknown"}
    assert sure == {(0, 1): "mit", (1, 0): "apache", (2, 0): "cc-noncommercial", (2, 1): "gpl"}
    assert set(sure.values()) <= set(NOTICES)
    assert find_licences(docs.limit(0)).count() == 0


def test_transcripts_recover_roles(spark):
    # Invented chats.
    names = [("User: ", "Assistant: "), ("Q: ", "A: "), ("", "")]
    chats = []
    for k in range(60):
        user, assistant = names[k % 3]
        lines = []
        for turn in range(2 + k % 4):
            lines += [f"{user}short question {turn}", "", f"{assistant}a much longer answer " + "with many words " * 12, "and a second line", ""]
        chats.append((str(k), "\n".join(lines), ["user", "assistant", "assistant"] * (2 + k % 4), "clash"))
    schema = "transcript_id string, text string, line_roles array<string>, chat string"
    labelled = spark.createDataFrame(chats[:45], schema)
    rows = spark.createDataFrame([*chats[45:], ("null", None, None, None), ("empty", "", [], None)], schema)
    found = {r["transcript_id"]: r for r in format_transcripts(rows, labelled).collect()}
    for key, _, roles, _ in chats[45:]:
        assert [t["role"] for t in found[key]["turns"] for _ in t["text"].split("\n")] == roles
        assert found[key]["chat"].startswith("<|user|>\nshort question 0\n<|end|>\n")
    assert found["null"]["turns"] == found["empty"]["turns"] == [] and found["null"]["chat"] == ""
    assert format_transcripts(rows.where(F.lit(False)), labelled).count() == 0


def test_an_untrained_transcript_model_still_parses():
    turns = parse("User: hello\nthere\n\nAssistant: hi", fit_turns([]))
    assert render(turns).count("<|end|>") == len(turns) >= 1
