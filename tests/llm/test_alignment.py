"""Token alignment against a comparison of all pairs of tokens."""

import os
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartcycle.llm import alignment
from cartcycle.llm.alignment import align_tokens

TEXTS = [
    "hello world", "a b", "  two  spaces  ", "x▁y", None, "", "<|endoftext|> hi <s>", "éàü 漢字 \U0001f600", "hello world",
    ".\n\n a\t", "\n b \n", " ", "unbelievably " * 300, "12,345.67 don't", "\x00\x1f",
]


@pytest.fixture(scope="module")
def files():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names the folder of tokenizers")
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def spans(sizes):
    ends = [sum(sizes[: k + 1]) for k in range(len(sizes))]
    return list(zip([0, *ends], ends))


def plainly_aligned(texts, byte_level, pieces):
    bytewise, piecewise = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
    bytewise.encode_special_tokens = True
    token = {i: t for t, i in bytewise.get_vocab().items()}
    counts, found = Counter(), []
    for text in texts:
        a = bytewise.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = piecewise.encode(text) if text else []
        covered = [1 if piecewise.is_byte(i) else len(piecewise.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        if "▁" in (text or ""):  # pieces give it back as a space
            a, b, covered = [], [], []
        in_a, in_b = spans([len(token[i]) for i in a]), spans(covered)
        links = [(i, j) for i, (s, e) in zip(a, in_a) for j, (t, f) in zip(b, in_b) if s < f and t < e]
        counts.update(links)
        ends = sorted({e for _, e in in_a} & {e for _, e in in_b})
        groups = [
            "|".join(",".join(str(i) for i, (_, e) in zip(ids, places) if first < e <= last) for ids, places in ((a, in_a), (b, in_b)))
            for first, last in zip([0, *ends], ends)
        ]
        found.append((len(a), len(b), links, groups))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), ";".join(groups))
        for n_a, n_b, links, groups in found
    ]


@pytest.mark.parametrize("most_pairs", [1_000_000, 0], ids=["counts in memory", "counts joined"])
def test_links_and_groups_are_those_of_all_pairs(spark, files, most_pairs):
    # A column named like one that the operator makes itself, and a repeated row.
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(TEXTS)], "doc_id long, text string, row int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *files, most_pairs=most_pairs).collect()}
    assert [found[k] for k in range(len(TEXTS))] == plainly_aligned(TEXTS, *files)


def test_no_documents_give_no_rows(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_workers_keep_no_words_once_texts_are_encoded(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(4)
    assert align_tokens(docs, *files).count() == len(TEXTS)
    words = spark.sparkContext.parallelize(range(4), 4).map(lambda _: sum(len(side) for both in alignment._MADE.values() for side in both.known))
    assert words.sum() == 0
