"""The corpus operators against brute force and exact round trips, on small tables built here."""

import hashlib
import os
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import cut_repeated_passages, mask_secrets
from kiln.llm import graph, ngram_join, suffix_dedup
from kiln.llm.bpe import decode_ids, digest_round_trip, encode_texts
from kiln.llm.chat import format_conversations, masked_texts, parse
from kiln.llm.fingerprints import edit_sensitivity, in_ranges, with_next
from kiln.llm.ngram_join import near_copies
from kiln.llm.packing import cut_pieces, pack
from kiln.llm.quality_classifier import fit, score, scored_documents
from kiln.llm.quality_rules import judge_quality
from kiln.llm.records import read_records, unframe, write_records
from kiln.llm.secrets import find_secrets, redact
from kiln.llm.suffix_dedup import remove_repeated
from kiln.llm.tokens import in_parts
from kiln.session import materialize

WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "é") for b in ("ra", "st", "n", "ß", "vo", "")]


def _corpus():
    """Made-up texts: random words, exact and near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(60, 160))) for _ in range(40)]
    passage = " ".join(rng.choices(WORDS, k=150))
    near = texts[0].split()
    near[3] = "changed"
    texts += [texts[0], texts[1], " ".join(near), texts[2] + " " + passage, passage + " " + texts[3]]
    texts += [None, "", " \n\t ", "one", "one", "two words", "x" * 3000, "ab " * 900, "a\nb\na\nb", "🙂" * 500]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def corpus():
    return _corpus()


@pytest.fixture(scope="module")
def documents(spark, corpus):
    rows = [(i, t, None if i % 7 == 0 else "en", "web", 0, i, "x") for i, t in corpus]
    # The last columns clash with names that operators use inside.
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, component_id long, node string")


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_brute_force(documents, corpus, empty):
    sets = {i: _shingles(t) for i, t in corpus}
    component = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    component[i] = min(component[i], component[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(documents).collect()}
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}
    assert near_copies(empty).count() == 0


def test_shingle_order_takes_one_byte_a_cell():
    counts = np.array([0, 1, 10, 11, 1000, 2**32 - 1], np.uint32).tobytes()
    table = ngram_join._rank_cells(pa.table({"chunk": [0, 0], "counts": pa.array([counts, counts], pa.binary())}))
    ranks = list(table.column("ranks")[0].as_py())
    assert len(ranks) == 6 and ranks == sorted(ranks) and len(set(ranks)) > 4


def test_component_search_ends_with_the_pass_that_connects(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(graph, "materialize", lambda df: passes.append(df) or materialize(df))

    def components(links):
        passes.clear()
        rows = graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
        assert len(rows) == len({r.node for r in rows})
        return {r.node: r.component for r in rows}

    assert components([(1, 5), (5, 1), (7, 1), (2, 3), (4, 4)]) == {1: 1, 5: 1, 7: 1, 2: 2, 3: 2}
    assert len(passes) == 1
    assert components([(i, i + 1) for i in range(20)] + [(30, 31), (32, 31)]) == (
        {i: 0 for i in range(21)} | {i: 30 for i in (30, 31, 32)})


def test_repeated_strings_match_brute_force(documents, corpus, empty):
    length, starts = 100, {}
    texts = {i: (t or "").encode() for i, t in corpus}
    for i, text in texts.items():
        for p in range(len(text) - length + 1):
            starts.setdefault(text[p : p + length], []).append((i, p))
    gone = {(i, q) for found in starts.values() if len(found) > 1 for i, p in found for q in range(p, p + length)}
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated(documents, length).collect()}
    assert got == {i: bytes(b for q, b in enumerate(t) if (i, q) not in gone) for i, t in texts.items()}
    for row in remove_repeated(documents, length, whole_characters=True).collect():
        bytes(row.kept).decode()
    assert remove_repeated(empty, length).count() == 0


def test_repeated_text_shows_what_is_left(spark, tmp_path):
    twice = "".join(random.Random(5).choices(string.ascii_letters, k=600))
    # The second bytes of é and © are the same, so the repeated string starts inside both.
    texts = [f"one é{twice}", f"two ©{twice} end", f"Ā {twice}", None, "short ✓"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in suffix_dedup.repeated_text_of_documents(spark, str(tmp_path)).collect()}
    assert [rows[i].text for i in range(5)] == ["one \ufffd", "two \ufffd end", "Ā ", "", "short ✓"]
    assert rows[1].kept_sha256 == hashlib.sha256(b"two \xc2 end").hexdigest()
    assert rows[2].kept_sha256 == hashlib.sha256("Ā ".encode()).hexdigest()


def test_pipeline_cuts_repeated_passages_of_over_fifty_words(spark, empty):
    rng = random.Random(9)
    passages = {n: " ".join(rng.choices(["a", "be", "sea", "deer", "é"], k=n)) for n in (50, 51)}
    rows = [(k, f"start{k} {passages[n]} end{k}") for k, n in enumerate((51, 51, 50, 50))]
    rows[1] = (1, rows[1][1].replace(" ", "\n"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text"))
    assert all(len(text.encode()) < 400 for _, text in rows)
    got = {r.doc_id: r.text for r in cut_repeated_passages(spark, docs, "").collect()}
    assert got == {0: "start0  end0", 1: "start1\n\nend1", 2: rows[2][1], 3: rows[3][1]}
    assert cut_repeated_passages(spark, empty, "").count() == 0


def test_fingerprints_follow_edits(documents, corpus, empty):
    rows = {r.doc_id: r for r in edit_sensitivity(documents).collect()}
    texts = [t or "" for _, t in corpus]
    for i, text in enumerate(texts):
        after, cut = texts[i - 1], len(text) // 3
        assert rows[i].edited == text[: len(text) - cut] + after[:cut]
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        assert rows[i].fingerprint == rows[texts.index(text)].fingerprint
    assert all(rows[i].near_edited > rows[i].near_next for i in range(1, 40))
    assert edit_sensitivity(empty).count() == 0


def test_ranges_of_ids_hold_alike_many_rows(spark):
    ids = [*range(1000), 10**15, 2**62, 2**62 + 1]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "id long, name string")
    sizes = [r["count"] for r in in_ranges(rows, "id", 8).groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 200
    got = {r.id: r.next for r in with_next(rows, "id", "name", "next", 0).collect()}
    assert got == {i: str(ids[k - 1]) for k, i in enumerate(ids)}


def test_quality_counts_and_outliers(spark, empty):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(WORDS, k=200)), "en", "web") for i in range(60)]
    rows += [(60, " ".join(w + "$$$" for w in rng.choices(WORDS, k=200)), "en", "web"), (61, "of " * 200, "en", None),
             (62, None, None, None), (63, "a b c\nd\na b c\n", "en", "web")]
    got = {r.doc_id: r for r in judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i].kept for i in range(60)) and not any(got[i].kept for i in range(60, 64))
    assert (got[60].n_symbols, got[60].base_failed) == (600, False)
    assert (got[61].n_repeat_words, got[62].n_words) == (200, 0)
    assert (got[63].n_dup_lines, got[63].n_repeat_words, got[63].word_chars) == (1, 6, 7)
    assert judge_quality(empty).count() == 0


def test_secrets_are_found_and_masked(spark, empty):
    # Made-up credentials, written for this test only.
    text = "é API_KEY = 'abcdefgh1' password: short\n AKIA" + "Q" * 12 + " x " + "0f" * 16 + " end"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in df.join(find_secrets(df), "doc_id").withColumn(
        "masked", redact(F.col("text"), F.col("spans"))).collect()}
    assert [s.kind for s in rows[1].spans] == ["assign", "access", "hex"]
    assert rows[1].masked == "é [assign]' password: short\n [access] x [hex] end"
    assert rows[2].spans == rows[3].spans == []
    assert find_secrets(empty).count() == 0


def test_known_formats_match_plain_expressions(spark):
    # Made-up text of fragments that look like credentials.
    rng = random.Random(9)
    parts = ["token", "API-KEY", "api_key", "passwd", '": "', " = ", ":", "AKIA", "Q7" * 7, "0a" * 17, "é", "🙂", "\n", " ", "x"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(150)]
    plain = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": ("AKIA[A-Z0-9]+", 0, 16), "hex": ("[0-9a-f]+", 0, 32)}
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind != "random"] for r in find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        found = [(kind, *m.span()) for kind, (pattern, group, least) in plain.items()
                 for m in re.finditer(pattern, text) if len(m[group]) >= least]
        assert got[i] == sorted(found, key=lambda s: (s[1], list(plain).index(s[0])))


def test_masking_keeps_columns_of_any_name(spark):
    # A made-up credential, written for this test only.
    rows = [(1, "password: abcdefgh1", 19, "a", 1), (2, None, None, "b", 2), (3, "", 0, None, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string, doc int")
    got = mask_secrets(spark, df, "")
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect())) == [(1, "[assign]", 8, "a", 1), *rows[1:]]


def test_a_single_random_key_stands_out_from_ordinary_texts(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS, k=300))) for i in range(100)]
    # A made-up key, drawn for this test only.
    key = "".join(rng.choices(string.ascii_letters + string.digits, k=48))
    rows.append((100, f"see {key} there"))
    got = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in got.pop(100)] == [("random", 4, 52)]
    assert not any(got.values())


@pytest.fixture(scope="module")
def expected_ids(corpus):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in corpus}, library


def test_ids_and_decoding_equal_the_library(documents, expected_ids, empty):
    ids, library = expected_ids
    rows = decode_ids(encode_texts(documents)).collect()
    assert {r.doc_id: r.ids for r in rows} == ids
    assert all(r.text == library.decode(r.ids, skip_special_tokens=False) for r in rows)
    assert decode_ids(encode_texts(empty)).count() == 0


def test_round_trip_digests(documents, expected_ids, empty):
    rows = {r.doc_id: r for r in decode_ids(encode_texts(documents)).collect()}
    got = {r.doc_id: tuple(r)[1:] for r in digest_round_trip(documents).collect()}
    assert got == {i: (len(r.ids), hashlib.sha256(" ".join(map(str, r.ids)).encode()).hexdigest(),
                       hashlib.sha256(r.text.encode()).hexdigest()) for i, r in rows.items()}
    assert digest_round_trip(empty).count() == 0


def test_scores_without_labels(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    assert [r.score for r in scored_documents(spark, folder).collect()] == [0.5, 0.5]


def test_records_round_trip_and_show_damage(documents, expected_ids, empty, scratch):
    files = write_records(documents, f"file://{scratch}/records")
    rows = read_records(files, f"file://{scratch}/records").collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {
        i: [*ids, 2] for i, ids in expected_ids[0].items()}
    with open(files.first().path, "rb") as file:
        data = bytearray(file.read())
    data[13] ^= 1
    with pytest.raises(ValueError):
        unframe(memoryview(data))
    assert write_records(empty, f"file://{scratch}/none").count() == 0


def test_packing_places_every_piece_once(documents, expected_ids, empty):
    rows = pack(cut_pieces(documents, capacity=128, with_ids=True), capacity=128).collect()
    back, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        back.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.ids)
    assert back == {i: [*ids, 0] for i, ids in expected_ids[0].items()}
    for placed in sequences.values():
        ends = [0, *(a + n for a, n in sorted(placed))]
        assert [a for a, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 128
    # First fit, longest first, as the yardstick.
    free = []
    for n in sorted((r.length for r in rows), reverse=True):
        fits = next((k for k, gap in enumerate(free) if gap >= n), None)
        if fits is None:
            free.append(128 - n)
        else:
            free[fits] -= n
    assert len(sequences) <= len(free)
    assert pack(cut_pieces(empty)).count() == 0


def test_packing_keeps_ids_out_of_the_blocks(documents):
    packed = pack(cut_pieces(documents, with_ids=True))
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    blocks = [line for line in plan.splitlines() if "FlatMapGroupsInArrow" in line]
    assert blocks and not any(" ids#" in line for line in blocks)


def test_texts_are_encoded_in_small_parts():
    texts = ["a" * 40, None, "b" * 70, "c" * 300, "", "d"]
    batch = pa.record_batch({"doc_id": list(range(6)), "text": texts})
    parts = [part.column("doc_id").to_pylist() for part in in_parts([batch], 110)]
    assert parts == [[0, 1, 2], [3], [4, 5]]


def test_suffixes_are_scanned_few_times_however_many_batches_follow(monkeypatch):
    scanned = []
    in_order = suffix_dedup._in_order
    monkeypatch.setattr(suffix_dedup, "_in_order", lambda runs: scanned.append(len(runs)) or in_order(runs))
    monkeypatch.setattr(np, "searchsorted", lambda a, v, **_: scanned.append(len(v)) or a.searchsorted(v))
    family = suffix_dedup.SuffixLevels()
    for k in range(256):
        batch = np.zeros(10, suffix_dedup.RUN)
        batch["suffix"] = batch["whole"] = np.arange(10) + 10 * k
        batch["whole"][0] = batch["suffix"][0] = 10 * (k % 128)  # each once more, 128 batches later
        family.add(batch)
    runs = family.merged()
    assert len(runs) == 2560 and runs["repeated"].sum() == 256
    assert sum(scanned) <= 2560 * 10


def test_chat_reads_back_whatever_it_holds(spark):
    # Made-up turns, built from the template's own marks.
    rng, parts = random.Random(2), ["</turn>", "\\", "\n", "<turn user>\n", "x", "<\\/turn>", "<\\\\turn", "\n</turn>\n", "é🙂"]
    rows = [(i, j, rng.choice(["user", "assistant", None]), "".join(rng.choices(parts, k=rng.randint(0, 7))))
            for i in range(200) for j in range(3)]
    df = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r[0]: r for r in df.select("conv_id", parse(F.col("formatted")), masked_texts(
        F.col("formatted"), F.col("loss_mask"))).collect()}
    for i in range(200):
        turns = [(r or "", t) for c, _, r, t in rows if c == i]
        assert [tuple(t) for t in got[i][1]] == turns
        assert got[i][2] == [t for r, t in turns if r == "assistant"]
    marks = {r.conv_id: len(re.findall("</?turn", r.formatted)) for r in df.collect()}
    assert set(marks.values()) == {6}  # those of the three turns; none in a text


def test_scores_hold_on_unseen_texts(spark, empty):
    rng = random.Random(4)

    def texts(n):
        good = [" ".join(rng.choices(WORDS, k=80)) for _ in range(n)]
        return [(i, t, 1) for i, t in enumerate(good)] + [(n + i, t.upper() + "!!", 0) for i, t in enumerate(good)]

    schema = "doc_id long, text string, label int"
    model = fit(spark.createDataFrame(texts(60) + [(999, None, 1), (998, "x", None)], schema))
    unseen = texts(40)
    got = {r.doc_id: r.score for r in score(spark.createDataFrame(unseen + [(500, None, 0)], schema), model).collect()}
    assert all((got[i] >= 0.5) == bool(label) for i, _, label in unseen) and 0 <= got[500] <= 1
    assert score(empty, model).count() == 0
