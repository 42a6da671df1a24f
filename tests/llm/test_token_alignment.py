"""Token alignment against the tokenizers themselves and plain Python, on small tables built here."""

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kiln.llm import token_alignment
from kiln.llm.token_alignment import Aligner, align_tokens, default_tokenizers, linked_pairs, weigh_links
from kiln.llm.tokens import byte_symbols


def _texts():
    """Made-up texts with every kind of white space, letter and mark that could be cut wrongly."""
    rng = random.Random(11)
    parts = ["the", "running", "Überraschung", "naïve", "привет", "мир", "日本語", "don't", "x=1;", "🙂", "<s>", "12345",
             "<|endoftext|>", "ﬁn", "é", "zz" * 9, "é", "à"]
    gaps = [" ", " ", " ", "  ", "   ", "\n", "\n\n", " \n ", "\t", "\r\n", " ", "　", "  ", " \u0085", "\x1c", "\x0b"]
    texts = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    return texts + [None, "", " ", "  ", "\n", " a", "a ", "a ▁b", "word " * 3000, "y" * 20_000, "same", "same"]


def _expected(texts):
    a_path, b_path = token_alignment.default_tokenizers()
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    byte = {s: i for i, s in enumerate(byte_symbols())}
    rows = []
    for text in texts:
        a_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids
        b_ids = b.encode(text or "")
        a_tokens = [bytes(byte[c] for c in a.id_to_token(i)) for i in a_ids]
        b_tokens = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                    b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or {b"".join(a_tokens), b"".join(b_tokens)} != {(" " + text).encode()}:
            rows.append(([], [], [], []))
            continue
        spans = []
        for ids, tokens in ((a_ids, a_tokens), (b_ids, b_tokens)):
            at, own = 0, []
            for i, token in zip(ids, tokens):
                own.append((at, at + len(token), i))
                at += len(token)
            spans.append(own)
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups, links, done = [], [], 0
        for cut in cuts:
            inside = [[s for s in own if done < s[1] <= cut] for own in spans]
            groups.append("|".join(",".join(str(i) for _, _, i in own) for own in inside))
            links += [(x[2], y[2]) for x in inside[0] for y in inside[1] if x[0] < y[1] and y[0] < x[1]]
            done = cut
        rows.append((a_ids, b_ids, groups, links))
    return rows


@pytest.mark.parametrize("common", [3, 100_000])
def test_alignment_matches_plain_python(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    texts = _texts()
    rows = _expected(texts)
    count = Counter(pair for *_, links in rows for pair in set(links))
    highest = Counter()
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    documents = spark.createDataFrame(
        [(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, row string, rare int").repartition(3)
    weighed = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
               for r in weigh_links(documents).collect()}
    assert weighed == {
        i: (len(a), len(b), len(groups), len(links), sum(count[p] == highest[p[0]] for p in links),
            sum(count[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, (a, b, groups, links) in enumerate(rows)}
    aligned = align_tokens(documents, with_groups=True)
    assert {r.doc_id: r.groups for r in aligned.collect()} == {i: ";".join(r[2]) for i, r in enumerate(rows)}
    pairs = {(r.a_id, r.b_id): r.documents for r in linked_pairs(aligned, Aligner(*default_tokenizers()).same).collect()}
    assert pairs == dict(count)
    assert sum(bool(r[0]) for r in rows) > 50


def test_no_and_repeated_documents(spark):
    documents = spark.createDataFrame([(1, "a b")] * 3, "doc_id long, text string")
    assert weigh_links(documents.limit(0)).count() == 0
    rows = weigh_links(documents).collect()
    assert len(rows) == 3 and {r.count_sum for r in rows} == {6}
    assert weigh_links(documents.selectExpr("doc_id", "cast(null as string) text")).first().n_a == 0
