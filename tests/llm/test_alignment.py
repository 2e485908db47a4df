"""Token alignment against a pairwise comparison of all tokens, and its counts over all texts."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from variantlab.llm import alignment

TEXTS = [
    None, "", " ", "a", "  two  spaces ", "Thing.\nEshaou. Anhahewh\tis edble\r\n\n", "aaaa " * 300, "it's 1234567 o'clock",
    "naïve café Éçmentelle größer señasción", "emoji \U0001f600 and 漢字仮名 \x00 <|endoftext|> <s> </s>", "a literal ▁ mark",
    "x" * 3000 + " " * 1200 + "y", "Thing.\nEshaou. Anhahewh\tis edble\r\n\n", "\x85   odd blanks\x1c \x1f", "=" * 70, "ends in a space ",
    "a\t b \n c\n d", "it 's 'll don't\n'd", "tab\t\t and\xa0 hard \xa0space",
]


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_bytes(), (folder / "piece_bpe_32k.model").read_bytes()


def piece_bytes(model, i):
    return bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()


def spans(ids, names):
    at, found = 0, []
    for i, name in zip(ids, names):
        found.append((i, at, at + len(name)))
        at += len(name)
    return found


def compared(texts, files):
    """Each text's result from all pairs of its tokens."""
    first = tokenizers.Tokenizer.from_str(files[0].decode())
    first.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    symbols = {}  # the vocabulary's letters for bytes, learned from the tokenizer itself
    for code in range(0x800):
        letters = "".join(tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0])
        symbols |= dict(zip(letters, chr(code).encode()))
    for byte_text in ("￿", "\U0010ffff", "\U00040000", "\U00080000", "\U000c0000", "ࠀ", "က", "退", "豈", "\U0001f600", "漢字仮名", "▁", " "):
        letters = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(byte_text)[0][0]
        symbols |= dict(zip(letters, byte_text.encode()))
    links, results = [], []
    for text in texts:
        a = first.encode(f" {text or ''}", add_special_tokens=False).ids
        b = model.encode(text or "")
        a_names, b_names = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a], [piece_bytes(model, i) for i in b]
        if not text or b"".join(a_names) != f" {text}".encode() or b"".join(b_names) != f" {text}".encode():
            links.append([]), results.append((0, 0, 0, ""))
            continue
        a, b = spans(a, a_names), spans(b, b_names)
        links.append([(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)])
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        inside = lambda tokens, low, high: ",".join(str(i) for i, _, e in tokens if low < e <= high)
        groups = [f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *ends], ends)]
        results.append((len(a), len(b), len(ends), ";".join(groups)))
    counts = Counter(pair for found in links for pair in found)
    best = {b: max(n for (_, c), n in counts.items() if c == b) for _, b in counts}
    return [
        (*r[:3], len(found), sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), r[3]) for r, found in zip(results, links)
    ]


@pytest.mark.parametrize("shared_pairs", [alignment.SHARED_PAIRS, 20])
def test_equals_comparison_of_all_tokens(spark, files, shared_pairs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string").selectExpr("n", "text", "'old' as N_Best")
    found = alignment.align(docs, *files, shared_pairs=shared_pairs)
    assert found.columns == ["n", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "token_groups"]
    rows = {r[0]: tuple(r[1:]) for r in found.collect()}
    wanted = compared(TEXTS, files)
    for k, text in enumerate(TEXTS):
        assert rows[k] == wanted[k], text
    assert wanted[10][0] == 0 < wanted[9][0]


def test_small_runs_of_texts_give_the_same(spark, files, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(TEXTS * 3)), "n int, text string")
    whole = sorted(map(tuple, alignment.align(docs, *files).collect()))
    both = alignment.ByteTokens(files[0]), alignment.PieceTokens(files[1])
    for text in TEXTS[3:]:
        units = alignment.Units(["a b", text])
        assert units.encode(both[0])[0].tolist() == [i for t in ("a b", text) for i in both[0].exact.encode(f" {t}", add_special_tokens=False).ids]
        assert units.encode(both[1])[0].tolist() == both[1].model.encode("a b") + both[1].model.encode(text)
    assert whole == sorted(map(tuple, alignment.align(docs.repartition(7), *files).collect()))


def test_empty_table(spark, files):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
