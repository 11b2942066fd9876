"""Quality rules, byte-level tokens, token files and toxicity, on whole texts."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import byte_bpe, quality_rules, queries, token_files, toxicity
from tests.llm.rows import DOCUMENTS, WORDS, documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_brute_force(spark):
    texts = odd_texts()
    judged = quality_rules.judge_quality(documents(spark, texts).withColumn("quality", F.lit("old")))
    assert len(judged.columns) == 6
    for row in judged.collect():
        q = row["quality"]
        found = (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"])
        assert found == counts(texts[row["doc_id"]])
        assert q["base_failed"] == (found[0] < 10 or 100 * found[4] > 20 * found[0])
        assert not (q["kept"] and q["base_failed"])


def test_quality_rules_keep_prose_and_reject_symbols(spark):
    rng = random.Random(4)
    prose = [sentence(rng, 80) for _ in range(5)]
    junk = [" ".join(w + "###" for w in text.split()) for text in prose]
    kept = {r["doc_id"]: r["quality"]["kept"] for r in quality_rules.judge_quality(documents(spark, prose + junk)).collect()}
    assert [kept[i] for i in range(10)] == [True] * 5 + [False] * 5


def test_stop_words_count_only_in_languages_that_have_a_list(spark):
    text = "Rano wyszliśmy nad rzekę, gdzie stary rybak naprawiał sieci i opowiadał dzieciom długie historie o zimie."
    docs = spark.createDataFrame([(i, text, lang, "web", len(text)) for i, lang in enumerate(["pl", None, "en"])], DOCUMENTS)
    assert {r["doc_id"]: r["quality"]["kept"] for r in quality_rules.judge_quality(docs).collect()} == {0: True, 1: True, 2: False}


def test_quality_of_empty_table(spark):
    assert quality_rules.judge_quality(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_byte_tokens_equal_the_plain_encoder_and_round_trip(spark):
    ranks = byte_bpe.read_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    table = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    texts = odd_texts() + ["a" * 70_000, "gap" + " " * 3000 + "end", "gap" + " " * 3000, "x\u00a0\x1c y " * 20_000, "<|endoftext|>"]
    tokens = byte_bpe.encode(documents(spark, texts).withColumn("token_ids", F.lit(0)), ranks)
    at_once = byte_bpe.round_trip(documents(spark, texts), ranks)
    for row in byte_bpe.decode(tokens, ranks).collect() + at_once.collect():
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == plain.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_white_space_too_long_for_the_regex_engine(spark):
    ranks = byte_bpe.read_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    text = "a" + "\n" * 2_000_000 + "b"
    assert byte_bpe.decode_ids(ranks, byte_bpe.encode_text(ranks, text)) == text.encode()


def test_missing_rank_file(spark, workdir):
    with pytest.raises(FileNotFoundError):
        byte_bpe.read_ranks(spark, workdir + "/none")


def test_token_files_hold_the_ids_in_order(spark, workdir):
    texts = odd_texts() + ["O\u0308l und STRASSE", "<|endoftext|> it's", "a\x1cb"]
    docs = documents(spark, texts)
    token_files.write_tokens(spark, docs.union(docs.where("doc_id = 3")), tokenizer_file("word_bpe_49k.json"), workdir + "/t", 2)
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    plain.encode_special_tokens = True
    expected, start = [], 0
    for i in sorted([*range(len(texts)), 3]):
        ids = plain.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    stored = spark.read.parquet(workdir + "/t")
    found = token_files.read_starts(spark, workdir + "/t").join(token_files.checksums(stored), "place").orderBy("place")
    assert [(r["doc_id"], r["start"], r["n_tokens"], r["ids_crc32"]) for r in found.collect()] == expected


def test_words_are_encoded_once_and_plain_ones_by_the_model(monkeypatch):
    with open(tokenizer_file("word_bpe_49k.json")) as file:
        definition = file.read()
    encoder, plain, asked = token_files.WordEncoder(definition), Tokenizer.from_str(definition), []
    whole = encoder.tokenizer

    class Asked:
        def encode_batch_fast(self, words, **options):
            asked.extend(words)
            return whole.encode_batch_fast(words, **options)

    encoder.tokenizer = Asked()
    texts = ["The STREET, the street\tit's", None, "  ", "Stra\u00dfe STRA\u00dfE?! \u00c9t\u00e9... \x1cx The 42nd H\u0331! \u0130"]
    for cached in (token_files.CACHED_WORDS, 0):
        monkeypatch.setattr(token_files, "CACHED_WORDS", cached)
        for part in (texts, texts[::-1], []):
            expected = [plain.encode(text or "", add_special_tokens=False).ids + [2] for text in part]
            assert encoder(part, 2).to_pylist() == expected
        if cached:
            assert sorted(asked) == sorted(["", "it's", "\x1cx", "42nd", "H\u0331!", "\u0130"])


def test_token_files_of_empty_table(spark, workdir):
    token_files.write_tokens(
        spark, spark.createDataFrame([], DOCUMENTS), tokenizer_file("word_bpe_49k.json"), workdir + "/t", 2
    )
    assert token_files.read_starts(spark, workdir + "/t").count() == 0


def test_token_lengths_are_read_without_token_ids(spark, workdir):
    token_files.write_tokens(spark, documents(spark), tokenizer_file("word_bpe_49k.json"), workdir + "/t", 2)
    plan = token_files.read_starts(spark, workdir + "/t")._jdf.queryExecution().executedPlan().toString()
    assert "n_tokens" in plan and "token_ids" not in plan


def toxic_examples(n: int, words: list[str], seed: int) -> tuple[list[str], list[int]]:
    """Invented insults in half of the texts."""
    rng, texts = random.Random(seed), []
    for i in range(n):
        text = sentence(rng, 40).split()
        for _ in range(3 * (i % 2)):
            text.insert(rng.randrange(40), rng.choice(words))
        texts.append(" ".join(text))
    return texts, [i % 2 for i in range(n)]


def test_toxicity_finds_unseen_misspellings():
    model = toxicity.fit(*toxic_examples(1500, ["blorgwart", "snizzlefink"], 1))
    texts, labels = toxic_examples(200, ["blorgwarts", "blorgwartt", "snizzlefinks", "ssnizzlefink"], 2)
    assert np.mean((model.score(texts) >= 0.5) == labels) > 0.9


def test_toxicity_of_odd_texts_and_labels(spark):
    labels = spark.createDataFrame([(i, v) for i, v in enumerate([0, 1, None, 0, 1, 7] * 8)] + [(6, 1)], "doc_id long, toxic int")
    docs = documents(spark).withColumn("toxicity", F.lit("old"))
    scores = [r["toxicity"] for r in toxicity.score_toxicity(docs, toxicity.fit_on(docs, labels)).collect()]
    assert len(scores) == len(odd_texts()) and all(0 <= s <= 1 for s in scores)
    untrained = toxicity.fit_on(docs, labels.limit(0))
    assert set(untrained.score(["a", None, ""])) == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), untrained).count() == 0


def test_toxicity_on_documents_outside_the_training_fold(spark, sf_mid):
    folder = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    known = spark.read.parquet(folder + "/labels.parquet")
    scored = queries.document_toxicity(spark, folder).where("held_out").join(known, "doc_id").toPandas()
    order = scored.sort_values("score")["toxic"].to_numpy()
    ranks = np.flatnonzero(order == 1) + 1
    area = (ranks.sum() - len(ranks) * (len(ranks) + 1) / 2) / (len(ranks) * (len(order) - len(ranks)))
    assert area > 0.95
    assert (scored["predicted"] == scored["toxic"]).mean() > 0.93


def test_words_of_the_test_texts_are_not_toxic_by_themselves():
    model = toxicity.fit(*toxic_examples(600, ["blorgwart"], 3))
    assert (model.score([" ".join(WORDS)]) < 0.5).all()
