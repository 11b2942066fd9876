"""Similar documents, shards, vector search, mixing, URL rules and token totals."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, mixing, queries, sharding, shingle_join, token_totals, url_filter
from marketlens.llm.components import connected_components
from marketlens.llm.vector_search import quantise, top_k
from marketlens.sources.tables import read_table
from tests.llm.rows import DOCUMENTS, documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text: str | None) -> set:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(sets[i]), top(i)) for i in range(len(texts))}


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join(f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


def near_copies(seed: int) -> list[str | None]:
    """Copies with few and many changes, around the similarity that counts."""
    rng = random.Random(seed)
    bases = [sentence(rng, n) for n in (8, 30, 33, 64, 130, 400)]
    texts = [edited(rng, rng.choice(bases), rng.choice([0, 0.01, 0.02, 0.03, 0.05])) for _ in range(150)]
    passage = sentence(rng, 60)
    return odd_texts(seed) + texts + [sentence(rng, 20) + " " + passage + " " + sentence(rng, 20) for _ in range(40)]


@pytest.mark.parametrize("seed", [1, 2])
def test_similar_groups_match_all_pairs(spark, seed, monkeypatch):
    if seed == 2:
        monkeypatch.setattr(shingle_join, "BLOCK", 16)
    texts = near_copies(seed)
    found = {r[0]: (r[1], r[2]) for r in shingle_join.group_similar(spark, documents(spark, texts)).collect()}
    assert found == groups(texts)


@pytest.mark.parametrize("block", [7, 2048])
def test_last_pass_alone_finds_every_group(spark, block, monkeypatch):
    monkeypatch.setattr(shingle_join, "STAR_PASSES", 0)
    monkeypatch.setattr(shingle_join, "SET_BLOCK", block)
    texts = near_copies(3)
    found = {r[0]: (r[1], r[2]) for r in shingle_join.group_similar(spark, documents(spark, texts)).collect()}
    assert found == groups(texts)


def test_no_step_has_a_row_for_each_pair(spark):
    """150 copies, each a little too different from all others."""
    rng = random.Random(4)
    base = sentence(rng, 300)
    texts = [edited(rng, base, 0.035) for _ in range(150)]
    docs = documents(spark, texts)
    rows = shingle_join.sketch(docs, np.zeros(0, np.uint64)).where("n_shingles > 0")
    tiles = shingle_join.shared_heads(rows).withColumn("component", F.col("doc_id"))
    near = shingle_join.possible_neighbours(tiles, rows).checkpoint()
    assert near.count() <= tiles.count()
    links = [tuple(r) for r in shingle_join.joining_links(docs, near, rows).collect()]
    assert len(links) < len(texts)
    found = {r[0]: (r[1], r[2]) for r in shingle_join.group_similar(spark, docs).collect()}
    assert found == groups(texts)


def test_similar_groups_of_repeated_ids_and_empty_table(spark):
    rng = random.Random(9)
    a, b = sentence(rng, 40), sentence(rng, 40)
    docs = spark.createDataFrame([(5, a, None), (5, a, "x"), (7, a, "x"), (None, a, "x"), (9, b, "x"), (9, None, "x")], "doc_id long, text string, digest string")
    found = sorted((r["doc_id"] or -1, r["component_id"]) for r in shingle_join.group_similar(spark, docs).collect())
    assert found == [(-1, 5), (5, 5), (5, 5), (7, 5), (9, 9), (9, 9)]
    assert shingle_join.group_similar(spark, docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    ids = list(range(60))
    random.Random(3).shuffle(ids)
    pairs = spark.createDataFrame([*zip(ids, ids[1:]), (100, 101)], "a long, b long")
    assert {tuple(r) for r in connected_components(pairs).collect()} == {(i, 0) for i in range(60)} | {(100, 100), (101, 100)}


def test_shards_are_even_and_whole(spark):
    texts = odd_texts() + [sentence(random.Random(i), 30) for i in range(600)] + ["one text with very many copies " * 4] * 500
    rows = sharding.shard_by_bytes(documents(spark, texts), 4, 64).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots, sizes, places = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        places[text].add(r["shard"])
    assert sorted(slots) == [0, 1, 2, 3] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest, mean = max(r["size"] for r in rows), sum(sizes.values()) / 4
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(largest, mean / 20)
    assert all(len(where) == 1 for text, where in places.items() if texts.count(text.decode()) < 10)


def test_shards_of_empty_table(spark):
    assert sharding.shard_by_bytes(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(0, 0.2, (400, 20))] + [[0.5] * 20] * 60 + [[0.25] * 7, []]
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] * 20]
    rows = [(i, v) for i, v in enumerate(vectors + odd)] + [(0, vectors[0]), (None, vectors[1])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", quantise("embedding").alias("vector"))
    found = {(r[0], r[1]): (r[2], r[3]) for r in top_k(data, F.col("vec_id") % 20 == 0, 7).collect()}
    whole = np.zeros((len(vectors), 20), int)
    for i, v in enumerate(vectors):
        whole[i, : len(v)] = np.floor(np.array(v) * 64)
    expected = {}
    for q in range(0, len(vectors), 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(scores)), -scores)) if i != q][:7]
        expected |= {(q, k): (i, scores[i]) for k, i in enumerate(best, 1)}
    assert found == expected
    assert top_k(data.limit(0), F.col("vec_id") % 20 == 0, 7).count() == 0
    assert top_k(data.where("vec_id < 3"), F.col("vec_id") == 0, 7).count() == 2


def test_mix_meets_the_targets(spark):
    rows = [(i, f"text {i}", "en" if i % 10 < 7 else "de", f"s{min(i % 7, 2)}", 1) for i in range(20_000)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    targets = {"lang": {"en": 0.5, "de": 0.5}, "source": {"s0": 0.25, "s1": 0.25, "s2": 0.5}}
    mixed = mixing.mix_documents(docs, targets, topic=F.lit("all"), tokens=F.lit(10), keep=0.4)
    sampled = mixed.where("mix.sampled").toPandas()
    assert abs(len(sampled) / len(rows) - 0.4) < 0.02
    for column, shares in targets.items():
        found = sampled[column].value_counts(normalize=True)
        assert all(abs(found[name] - share) < 0.02 for name, share in shares.items())


@pytest.mark.parametrize("in_memory", [10_000, 0])
def test_mix_keeps_the_target_of_every_source(spark, in_memory):
    rows = [(i, f"text {i}", "en", f"s{i % 300:03}", 1) for i in range(3000)]
    targets = {"source": {f"s{i:03}": 3.0 if i >= 250 else 1.0 for i in range(300)}}
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for wanted in (targets, None):
        mixed = mixing.mix_documents(docs, wanted, topic=F.lit("all"), tokens=F.lit(10), keep=0.2, categories=in_memory)
        found = {r["source"]: r["mix"]["probability"] for r in mixed.collect()}
        shares = (wanted or {"source": dict.fromkeys(found, 1.0)})["source"]
        assert len(found) == 300
        assert all(abs(found[s] - 0.2 * 300 * share / sum(shares.values())) < 1e-6 for s, share in shares.items())


def test_mix_of_odd_rows(spark):
    docs = documents(spark).withColumn("topic", F.lit("old")).withColumn("mix", F.lit(1))
    mixed = mixing.mix_documents(docs, categories=1)
    assert mixed.count() == len(odd_texts()) and "topic" in mixed.columns
    assert mixed.where("mix.probability between 0 and 1 and mix.sampled is not null").count() == len(odd_texts())
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mix_weighs_documents_by_their_tokens(spark, sf_small):
    ranks = byte_bpe.read_ranks(spark, queries.tokenizer_file(queries.BYTE_RANKS))
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, sf_small, "documents").collect()}
    found = {r["doc_id"]: r["n_tokens"] for r in queries.source_mix(spark, sf_small).collect()}
    assert found == {i: len(byte_bpe.encode_text(ranks, text)) for i, text in texts.items()}


def judged_by_hand(url: str | None) -> tuple[str, str, str | None, str]:
    host, path = "", ""
    if url and "://" in url:
        rest = re.split(r"[?#]", url.split("://", 1)[1])[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path
    fits = [r for r in url_filter.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        rule = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, rule.host + rule.path, rule.verdict
    return host, path, None, "block" if set(re.split(r"[.-]", host)) & set(url_filter.BLOCKED_WORDS) else "allow"


def test_url_verdicts_match_plain_rules(spark, sf_mid):
    urls = [
        None, "", "no scheme/net/", "http://", "http://net", "http://net/", "http://NET/a?b", "x://a.example.net/en/1#c", "x://a.example.net/en",
        "x://anet/", "x://example.com/de/://net/", "x://b.example.com/dex", "x://c.org/fr/", "x://org/fr/?q", "x://org?/fr/", "x://my-casino.org/en/",
        "x://a.b.c.net\n/x", "x://.net/", "x://\u00c4.NET/",
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    for r in url_filter.judge_urls(spark, pages).collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == judged_by_hand(urls[r["page_id"]]), r
    assert url_filter.judge_urls(spark, pages.limit(0)).count() == 0
    known = {r["page_id"]: r["url"] for r in spark.read.parquet(sf_mid + "/pages.parquet").collect()}
    for r in queries.page_verdicts(spark, sf_mid).collect():
        assert tuple(r)[1:] == judged_by_hand(known[r["page_id"]])


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("key"), "id").alias("key"))
    cascade = url_filter.build_cascade(keys, keys.where("hash(key) % 7 = 0"))
    assert len(cascade.filters) > 1
    assert keys.where(cascade.contains(F.col("key")) != (F.expr("hash(key) % 7 = 0"))).count() == 0


CHANGES = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"


def test_token_totals_follow_changes_once(spark, workdir):
    first = spark.createDataFrame([("web", "en", "v1", None, 10), ("web", "en", "v1", None, 5), (None, None, "v1", None, 3)], CHANGES)
    second = spark.createDataFrame([("web", "en", "v1", 10, 12), ("web", "en", "v1", 5, None), (None, None, "v1", 3, None)], CHANGES)
    assert token_totals.read_totals(spark, workdir + "/none").count() == 0
    root = workdir + "/totals"
    assert token_totals.commit_batch(spark, root, "1", first)
    assert token_totals.commit_batch(spark, root, "2", second)
    assert not token_totals.commit_batch(spark, root, "2", second)
    assert token_totals.commit_batch(spark, root, "3", second.limit(0))
    assert [tuple(r) for r in token_totals.read_totals(spark, root).collect()] == [("web", "en", "v1", 1, 12)]


def test_a_write_that_broke_off_does_not_count(spark, workdir):
    batch = spark.createDataFrame([("web", "en", "v1", None, 10)], CHANGES)
    broken = workdir + "/totals/1/0000"
    token_totals.signed_sums(batch).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert token_totals.read_totals(spark, workdir + "/totals").count() == 0
    assert token_totals.commit_batch(spark, workdir + "/totals", "1", batch)
    assert token_totals.read_totals(spark, workdir + "/totals").first()["n_tokens"] == 10


def test_long_block_list_from_a_table(spark):
    """Every third of 60,000 host names is listed, beside 240,000 names that no page has."""
    listed = spark.range(300_000).selectExpr("concat('name', id * 3) as key", "id as note")
    pages = spark.range(60_000).selectExpr("id as page_id", "concat('http://www.name', id, '.example/') as url")
    judged = url_filter.judge_urls(spark, pages, blocked=listed.union(listed.limit(5)).unionByName(spark.createDataFrame([(None, 0)], "key string, note long")))
    assert judged.where("(verdict = 'block') != (page_id % 3 = 0)").count() == 0
