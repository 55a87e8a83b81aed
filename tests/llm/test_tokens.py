"""Token ids, token files, section counts and packing against direct encoding."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentinelle.llm.packing import Limits, best_fit, cut_documents, pack
from sentinelle.llm.storage import new_folder
from sentinelle.llm.token_counts import count_section_tokens
from sentinelle.llm.token_files import read_token_files, write_token_files
from sentinelle.llm.tokenize import Encoder
from sentinelle.llm.words import texts_of

ODD = ["", " ", "\n", "<|endoftext|> a<|endoftext|>b", "a  b  c \n", "  x", "don't I'LL ΣΑΣ İ é ﬁ 12 3'4", "　 a 　 b  \n c", "x" * 5000,
       "́á ́", "tab\tb\x1cc\x85 d", "the  of\n\n\n the \r\n", "émeu  ligne", "🙂 ok 🙂🙂"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_without_positions(tokenizers, prose, name):
    latin = "".join(map(chr, [*range(33, 127), *range(0xA1, 0x250)]))
    draw = random.Random(0)
    texts = [*ODD, *latin, *("".join(draw.choices(latin, k=9)) for _ in range(2000)), *(draw.choice(["Ab,", "it's", "ÉTÉ.", "<|endoftext|>,", "a<b", "x|>y"]) + prose(i, 3).title() for i in range(50))]
    encode = Encoder(str(tokenizers / name))
    found = encode.encode(texts_of(pa.array(texts)))
    for i, want in enumerate(encode.tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert found.ids[found.first[i] : found.first[i + 1]].tolist() == want.ids, texts[i]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_whole_text_encoding(tokenizers, prose, name):
    texts = [*ODD, *(prose(i, 50) for i in range(20)), *ODD]
    path = str(tokenizers / name)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    small = Encoder(path, positions=True, remembered=5)
    for _ in range(2):  # the second time after it has forgotten its pieces
        data = texts_of(pa.array(texts))
        found = small.encode(data)
        for i, (text, want) in enumerate(zip(texts, expected)):
            part = slice(found.first[i], found.first[i + 1])
            assert found.ids[part].tolist() == want.ids
            at = np.cumsum([data.offsets[i], *(len(c.encode()) for c in text)])
            assert list(zip(found.starts[part], found.ends[part])) == [(at[a], at[b]) for a, b in want.offsets]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_whose_sums_over_powers_collide(tokenizers, name):
    word = "a"
    while len(word) < 4096:
        word += word.translate({97: "b", 98: "a"})
    texts = [word, word.translate({97: "b", 98: "a"})]
    encode = Encoder(str(tokenizers / name))
    found = encode.encode(texts_of(pa.array(texts)))
    for i, text in enumerate(texts):
        assert found.ids[found.first[i] : found.first[i + 1]].tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def documents(spark, prose):
    rows = [(i * 7 % 101, text) for i, text in enumerate([*ODD, None, *(prose(i, 40 * i) for i in range(30))])]
    rows.append((None, "no key"))
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("a clashing column")).repartition(5), rows


def test_token_files_round_trip(spark, tokenizers, prose):
    docs, rows = documents(spark, prose)
    path = str(tokenizers / "word_bpe_49k.json")
    folder = new_folder(spark, "test-tokens")
    manifest = write_token_files(docs, folder, path, end_id=1)
    found = {r["doc_id"]: r for r in read_token_files(spark, folder).collect()}
    encode = Tokenizer.from_file(path)
    before = 0
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 1]
        row = found.pop(key)
        assert (row["start"], row["n_tokens"]) == (before, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        before += len(ids)
    assert not found
    assert manifest.agg(F.sum("tokens")).first()[0] == before


def test_empty_tables(spark, tokenizers):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = str(tokenizers / "word_bpe_49k.json")
    folder = new_folder(spark, "test-tokens")
    write_token_files(none, folder, path, end_id=1)
    assert read_token_files(spark, folder).count() == 0
    assert pack(cut_documents(none, path, 16, 0)).count() == 0
    assert count_section_tokens(none, path).count() == 0


def test_section_tokens_add_up(spark, tokenizers, prose):
    docs, rows = documents(spark, prose)
    path = str(tokenizers / "byte_bpe_50k.json")
    encode = Tokenizer.from_file(path)
    found = defaultdict(list)
    for r in count_section_tokens(docs, path).collect():
        found[r["doc_id"]].append(tuple(r)[1:])
    for key, text in rows:
        lines = (text or "").split("\n")
        lines = [line + "\n" for line in lines[:-1]] + [line for line in lines[-1:] if line or len(lines) == 1]
        got = sorted(found[key])
        assert [s for s, *_ in got] == list(range(len(lines)))
        assert [n for _, _, n, _ in got] == [len(line) for line in lines]
        counts = [0] * len(lines)
        starts = np.cumsum([0, *map(len, lines)])
        for a, b in encode.encode(text or "", add_special_tokens=False).offsets:
            overlaps = [max(0, min(b, y) - max(a, x)) for x, y in zip(starts, starts[1:])]
            section = max(range(len(lines)), key=lambda i: (overlaps[i], -i)) if b > a else max(0, np.searchsorted(starts, a, side="right") - 1)
            counts[min(section, len(lines) - 1)] += 1
        assert [n for *_, n in got] == counts


def test_packing_is_complete_and_gapless(spark, tokenizers, prose):
    docs, rows = documents(spark, prose)
    path = str(tokenizers / "word_bpe_49k.json")
    pieces = cut_documents(docs, path, 256, 0).withColumn("_group", F.lit("a clashing column"))
    packed = pack(pieces, Limits(256), group_pieces=40).collect()
    together = pack(pieces, Limits(256)).select("sequence_id").distinct().count()
    assert len({r["sequence_id"] for r in packed}) <= together + 1
    encode = Tokenizer.from_file(path)
    whole, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(packed, key=lambda r: r["piece"]):
        assert r["start"] == 256 * r["piece"] == len(whole[r["doc_id"]]) // 4
        assert r["length"] * 4 == len(r["ids"])
        whole[r["doc_id"]] += bytes(r["ids"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for key, text in rows:
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert zlib.crc32(whole[key]) == zlib.crc32(ids.tobytes())
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces[:-1])]).tolist()
        assert sum(n for _, n in pieces) <= 256


def test_best_fit_keeps_every_limit_and_wastes_little():
    lengths = np.random.default_rng(0).integers(1, 2049, 20_000)
    sequence, _ = best_fit(lengths, Limits(2048))
    assert np.bincount(sequence, lengths).max() <= 2048
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 2048 + 1
    sequence, _ = best_fit(lengths // 8 + 1, Limits(2048, documents=6, attention=400_000))
    assert np.bincount(sequence).max() <= 6
    assert np.bincount(sequence, (lengths // 8 + 1) ** 2).max() <= 400_000
    with pytest.raises(ValueError, match="fits in no sequence"):
        best_fit(np.array([5]), Limits(4))
