"""The training-data operators on small rows: against brute force, in exact round trips, and on odd rows.

All texts, names, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pushtrail.llm import (
    archives,
    common,
    decontamination,
    jobs,
    mixing,
    near_duplicates,
    outliers,
    secrets,
    sharding,
    surrogates,
    token_packing,
    toxicity,
)
from pushtrail.llm.text_statistics import repeated_words
from pushtrail.session import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string"


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, repeated rows, and columns named like the operators' own."""
    rows = [(n, words(n, 60), "en", f"s{n % 3}") for n in range(30)]
    rows += [(30, None, "en", "s0"), (31, "", None, None), (None, words(1, 60), "en", None), (32, " \n ", "en", "s1")]
    rows += [(33, words(33, 20_000), "en", "s1"), (2, words(2, 60), "en", "s2"), (2, words(2, 60), "en", "s2")]
    docs = spark.createDataFrame(rows, DOCS).withColumns({c: F.lit(1) for c in ("size", "group", "class", "row", "position")})
    return docs.repartition(3)


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.where("false")


def test_repeated_words_match_brute_force():
    draw = random.Random(1)
    for _ in range(200):
        text = [b"%d" % draw.randint(0, 2) for _ in range(draw.randint(0, 30))]
        windows = [tuple(text[i : i + 5]) for i in range(len(text) - 4)]
        found = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert repeated_words(text) == len(found)


def test_outliers_are_far_from_their_group(spark, odd_docs, no_docs):
    junk = [(100 + n, " ".join(f"{w}***" for w in words(n, 60).split()), "en", "s0") for n in range(2)]
    rows = [(n, words(n, 60), "en", "s0") for n in range(30)] + junk
    judged = outliers.judge_documents(spark.createDataFrame(rows, DOCS), carry=["doc_id"])
    assert {r["doc_id"] for r in judged.where("outlier").select("doc.doc_id").collect()} == {100, 101}
    assert outliers.judge_documents(odd_docs).where("not outlier").count() == 37
    assert outliers.judge_documents(no_docs).count() == 0


def test_near_duplicates_match_brute_force(spark, odd_docs, no_docs):
    draw, texts = random.Random(2), []
    for group in range(8):
        original = words(group, 120).split()
        for copy in range(group + 1):
            changed = list(original)
            for at in draw.sample(range(len(changed)), min(copy, 4)):
                changed[at] = f"new{copy}"
            texts.append(" ".join(changed))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if len(x & y) >= 0.8 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
    docs = spark.createDataFrame([(n, t, "en", "s") for n, t in enumerate(texts)], DOCS)
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(least))
    kept = near_duplicates.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 34
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


def test_near_duplicates_are_found_among_many_texts_of_one_template(spark):
    # All texts have a similarity of 0.77 by the template; those of a pair also share the start of their own part.
    template, texts = words(1, 178), []
    for pair in range(300):
        shared = words(1000 + pair, 6) if pair < 100 else ""
        texts += [f"{template} {shared} {words(2000 + 2 * pair + n, 20 if shared else 26)}" for n in range(2)]
    docs = spark.createDataFrame([(n, t, "en", "s") for n, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {n: n - n % 2 if n < 200 else n for n in range(600)}


def test_long_texts_reach_python_workers_a_few_at_a_time(spark, monkeypatch):
    signed, most = near_duplicates._signed, 2 * common.BATCH_BYTES

    def checked(batches):
        def few():
            for batch in batches:
                if batch.nbytes > most:
                    raise ValueError(f"{batch.nbytes} bytes at once")
                yield batch

        return signed(few())

    monkeypatch.setattr(near_duplicates, "_signed", checked)
    before = spark.conf.get(common.BATCH_BYTES_KEY)
    docs = spark.range(0, 24, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("word"), F.col("id"), F.lit(" ")), 100_000).alias("text"))
    assert near_duplicates.near_duplicate_classes(docs).count() == 24
    assert spark.conf.get(common.BATCH_BYTES_KEY) == before


def test_signatures_are_deleted_once_the_classes_are_known(spark):
    docs = spark.createDataFrame([(n, words(n // 2, 60), "en", "s") for n in range(8)], DOCS)
    folder = Path(checkpoint_root(spark).removeprefix("file:"), "pushtrail")
    before = {path.name for path in folder.glob("*")}
    found = near_duplicates.near_duplicate_classes(docs)
    added = {path.name.rsplit("-", 1)[0] for path in folder.glob("*") if path.name not in before}
    assert "text-keys" in added and "signatures" not in added
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == {n: n - n % 2 for n in range(8)}


def test_repeated_texts_are_near_duplicates_of_the_single_text(spark):
    texts = [" ".join([words(n // 2, 200)] * (1 + n % 2 * 3)) for n in range(40)]
    docs = spark.createDataFrame([(n, t, "en", "s") for n, t in enumerate(texts)], DOCS)
    found = near_duplicates.near_duplicate_classes(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {n: n - n % 2 for n in range(40)}


def test_dart_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(3)
    elements = draw.integers(0, 2**63, 300).astype(np.uint64)
    a, b = draw.uniform(0.5, 4, 300), draw.uniform(0.5, 4, 300)
    signed = near_duplicates.dart_signatures(np.repeat([0, 1], 300), np.tile(elements, 2), np.concatenate([a, b]), 2, 4096)
    assert abs((signed[0] == signed[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_changed_questions_are_found_if_values_change_throughout(spark, odd_docs, no_docs):
    asked = "a farmer has 12 apples and gives 5 kg away so how many of the 12 apples does the farmer keep until evening comes"
    benchmark = spark.createDataFrame([(7, asked), (7, asked), (8, None), (9, "too short"), (10, "3 4 5 6 7 8 9")], "item_id long, text string")
    around = words(1, 30)
    rows = [
        (1, f"{around} {asked} {around}"), (2, f"{around} {asked.replace('12', '40').replace('5 kg', '9 lb')}"),
        (3, asked.replace("12", "40", 1)), (4, around), (5, None), (6, ""), (10, "a table with 21 22 23 24 25 26 27 28 in it"),
    ]
    found = decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["changed"] > 0, r["consistent"]) for r in found} == {
        (1, 7, False, True), (2, 7, True, True), (3, 7, True, False)
    }
    assert decontamination.without_contamination(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.without_contamination(no_docs, benchmark).count() == 0


def test_questions_are_found_under_other_names(spark):
    # Made-up word problems: names start the sentences, and one has two words.
    asked = {
        1: "Nora has 12 apples. Nora gives 5 of them to Liam. Nora then buys 3 more. How many apples does Nora have now?",
        2: "Omar Reyes drives 40 km. Omar Reyes rests and drives 20 km more. How far did Omar Reyes drive on that day?",
    }
    benchmark = spark.createDataFrame(list(asked.items()), "item_id long, text string")
    rows = [
        (1, asked[1].replace("Nora", "Ada").replace("Liam", "Ben").replace("12", "17")), (2, asked[2].replace("Omar Reyes", "Ida")),
        (4, "Nora has a dog. Nora walks it to the park every day. How many parks does the town have now?"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.find_contamination(docs, benchmark).where("consistent").collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} >= {(1, 1), (2, 2)} and not any(r["doc_id"] == 4 for r in found)


@pytest.mark.parametrize("broadcast, hashes, searched", [(0, 10**6, 20_000), (0, 0, 0)])
def test_large_benchmarks_and_long_lists_of_names(spark, monkeypatch, broadcast, hashes, searched):
    for name, value in {"BROADCAST_WINDOWS": broadcast, "BROADCAST_HASHES": hashes, "SEARCHED_WORDS": searched}.items():
        monkeypatch.setattr(decontamination, name, value)
    asked = "a farmer has 12 apples and gives 5 kg away so how many of the 12 apples does the farmer keep until evening comes"
    names = "Nora Liam " * 20_000
    docs = spark.createDataFrame([(1, names + asked), (2, names), (3, asked.replace("12", "30"))], "doc_id long, text string")
    found = decontamination.find_contamination(docs, spark.createDataFrame([(7, asked)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["changed"], r["consistent"]) for r in found} == {(1, 0, True), (3, 1, True)}


def test_secrets_of_many_owners_are_examples(spark, odd_docs, no_docs):
    copied, own = "token=abcdef123456ghij", "x password: 'q1w2e3r4t5y6u7'"
    rows = [(n, copied, "en", f"s{n}") for n in range(3)] + [(3, own, "en", "s0"), (4, "AKIA0123 token=short", "en", None)]
    found = secrets.find_secrets(spark.createDataFrame(rows, DOCS), "source", "lang").collect()
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["owners"], s["live"]) for s in r["spans"]] for r in found}
    assert spans == {**{n: [("assign", 0, 22, 3, False)] for n in range(3)}, 3: [("assign", 2, 27, 1, True)], 4: []}
    # One owner's secret that stands in several repositories is an example too.
    rows = [(n, "token = abcdef0123456789", f"r{n}", "s") for n in range(3)]
    found = secrets.find_secrets(spark.createDataFrame(rows, DOCS), "source", "lang", example_repositories=3).collect()
    assert not any(s["live"] for r in found for s in r["spans"])
    assert secrets.find_secrets(odd_docs, "source", "lang").count() == odd_docs.count()
    assert secrets.find_secrets(no_docs, "source", "lang").count() == 0


def test_mix_meets_its_targets_in_schedule_order(spark, odd_docs, no_docs):
    rows = [(n, words(n, 20), "en", "abc"[n % 3]) for n in range(600)]
    plan = mixing.plan_curriculum(spark.createDataFrame(rows, DOCS), carry=["source"]).cache()
    by_source = {r["source"]: r for r in plan.groupBy("doc.source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    # All words are 12,000, so the mix takes 18,000: 9,000 by weight 3 is capped at 8,000, and 10,000 are shared 1 to 2.
    assert {s: round(r["target"]) for s, r in by_source.items()} == {"a": 8000, "b": 3333, "c": 6667}
    assert all(abs(r["taken"] - r["target"]) <= 10 for r in by_source.values())
    # The second source's weight rises, the third one's falls.
    mean = {r[0]: r[1] for r in plan.select("doc.source", F.explode("positions").alias("p")).groupBy("source").agg(F.avg("p")).collect()}
    assert mean["b"] > mean["a"] > mean["c"]
    plan.unpersist()
    assert mixing.plan_curriculum(odd_docs).count() == odd_docs.count() and mixing.mixed(no_docs).count() == 0


def test_training_order_numbers_every_use(spark, odd_docs, tmp_path):
    odd_docs.select("doc_id", "text", "source").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.source_mixture(spark, str(tmp_path)).collect()
    uses = sorted((place, position) for r in found for place, position in zip(r["places"], r["positions"], strict=True))
    assert len(found) == odd_docs.count() and [place for place, _ in uses] == list(range(len(uses))) and len(uses) > 30
    assert [position for _, position in uses] == sorted(position for _, position in uses)
    assert all(r["taken"] == len(r["places"]) * r["size"] for r in found)


def test_packing_is_best_fit_decreasing(spark, odd_docs, no_docs):
    draw = random.Random(4)
    for _ in range(50):
        sizes, capacity = [draw.randint(1, 60) for _ in range(40)], 64
        rooms: list[int] = []
        for size in sorted(sizes, reverse=True):
            fits = [room for room in rooms if room >= size]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - size)
        assert sharding.pack([(s, sizes.count(s)) for s in set(sizes)], capacity)[0] == len(rooms)
    placed = sharding.assign_shards(odd_docs, shards=4).collect()
    by_text: dict = {}
    for r in placed:
        by_text.setdefault(r["doc"]["text"] or "", set()).add(r["shard"])
    assert len(placed) == odd_docs.count() and all(len(shards) == 1 for shards in by_text.values())
    slots = sorted((r["shard"], r["slot"]) for r in placed)
    assert slots == [(s, k) for s in sorted({s for s, _ in slots}) for k in range(sum(s == x for x, _ in slots))]
    assert sharding.assign_shards(no_docs).count() == 0


def test_shards_keep_the_order_of_written_rows(spark, tmp_path):
    rows = [(n, words(n % 900, 5), "en", "s") for n in random.Random(6).sample(range(1000), 1000)]
    place = {row[0]: n for n, row in enumerate(rows)}
    spark.createDataFrame(rows, DOCS).coalesce(3).write.option("maxRecordsPerFile", 70).parquet(str(tmp_path / "docs"))
    found = corpus_pipeline.balanced_shards(spark, spark.read.parquet(str(tmp_path / "docs")), "").orderBy("shard", "slot").collect()
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in sorted(found, key=lambda r: (r["shard"], place[r["doc_id"]]))]
    assert len(found) == 1000


def test_personal_data_gets_consistent_surrogates(spark, odd_docs, no_docs):
    rows = [
        (1, "mail Ann.Lee@shop.example or +1 (212) 555-0187, card 4539578763621486.\nMary Miller met Mrs. Brown"),
        (2, "ANN.LEE@shop.example from 10.0.0.7; +1 212 555 0187"), (3, None), (4, ""),
    ]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").select("doc.*", "entities")
    made = {r["doc_id"]: r for r in found.collect()}
    one, two = made[1]["text"], made[2]["text"]
    assert (made[1]["entities"], made[2]["entities"], made[3]["text"], made[4]["text"]) == (5, 3, None, "")
    assert not any(real in one + two for real in ("Lee", "LEE", "555", "0187", "10.0.0.7", "453957", "Mary", "Miller", "Brown"))
    assert one.split()[1].lower() == two.split()[0].lower()  # one person, two spellings
    digits = "".join(c for c in one.split(", card")[0].split(" or ")[1] if c.isdigit())
    assert digits == "".join(c for c in two.split("; ")[1] if c.isdigit())
    card = [int(c) for c in one.split("card ")[1][:16]][::-1]
    assert (sum(card[::2]) + sum(sum(divmod(2 * d, 10)) for d in card[1::2])) % 10 == 0
    assert one.split("\n")[1].split()[0] in surrogates.GIVEN_NAMES[1] and "Mrs. " in one
    assert surrogates.replace_personal_data(odd_docs, "k").count() == odd_docs.count()
    assert surrogates.replace_personal_data(no_docs, "k").count() == 0


def test_names_are_replaced_wherever_they_recur_and_in_any_script(spark):
    # Invented people.
    rows = [(1, "Mary Miller came. Miller left with Millers, and Mary stayed.", "h", "e"), (2, "山田@例え.jp wrote", None, None)]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string, text_key string, entities string"), "k")
    one, two = found.orderBy("doc.doc_id").collect()
    mary, miller = one["doc"]["text"].split()[:2]
    assert one["doc"]["text"] == f"{mary} {miller} came. {miller} left with Millers, and {mary} stayed."
    assert (mary, miller) != ("Mary", "Miller") and (one["doc"]["text_key"], one["doc"]["entities"], one["entities"]) == ("h", "e", 1)
    new = two["doc"]["text"]
    assert not set(new) & set("山田例え") and new.endswith(".jp wrote") and new[2] == "@" and len(new) == len(rows[1][1])


def test_surrogates_are_nobodys_real_data(spark):
    # Addresses this short have 105 surrogates, of which 50 are in use.
    rows = [(n, f"from {v}@{c}.org on") for n, (v, c) in enumerate((v, c) for v in "aeiou" for c in "bcdfghjklm")]
    made = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    new = {r["doc"]["text"] for r in made}
    assert len(new) == 50 and not new & {text for _, text in rows}


def test_token_ids_survive_packing(spark, tmp_path):
    import os

    from tokenizers import Tokenizer

    draw = np.random.default_rng(5)
    for bits in (1, 7, 16, 17):
        ids = draw.integers(0, 2**bits, 70_001).astype(np.uint32)
        packed = token_packing.pack_ids(ids, bits)
        assert len(packed) == -(-len(ids) * bits // 8)
        assert (token_packing.unpack_ids(packed, bits, 65_000, 5_000) == ids[65_000:70_000]).all()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    texts = ["a b", "two  spaces\n \n x", " lead", "it's 12% — «é»  z", "<|endoftext|> end", "", None, "tail "]
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    token_packing.write_packed(docs, str(tmp_path / "ids"), tokenizer_json)
    found = token_packing.read_packed(spark, str(tmp_path / "ids")).orderBy("start").collect()
    plain = Tokenizer.from_str(tokenizer_json)
    assert [r["ids"] for r in found] == [[*plain.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    assert [r["start"] for r in found] == list(np.cumsum([0, *[r["n_tokens"] for r in found]])[:-1])


def test_words_are_tokenized_once_whatever_follows_them():
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_packing.PieceEncoder(file.read())
    tokenizer, given = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefgh", k=9)) for _ in range(200)]
    ends = ["", ",", ".", "!?", "'s", "'ll.", "é", "1", "-x", ";", ":", "\n", "\tÄ", "\u00a0b", "_"]
    texts = ["".join(f"{word}{draw.choice(ends[:-4])} " for word in draw.choices(words, k=300)).strip() for _ in range(50)]
    texts += [f"{a}{b} {a}{b}" for a in words[:9] for b in ends] + ["", " ", " x", "x ", "x  y", "<|endoftext|>.", "日本 語."]
    found = encoder.encode(texts)
    assert [ids.tolist() for ids in found] == [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert sum(map(len, given)) < sum(map(len, texts)) / 8
    assert encoder.encode([]) == []


def test_toxicity_is_learnt_from_positives_alone(spark, odd_docs, no_docs):
    rows = [(n, words(n, 40) + (" vile rotten" if n % 5 == 0 else ""), "en", "s") for n in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = docs.where("doc_id >= 300").select("doc_id", model.score()("text").alias("s")).collect()
    assert np.mean([(r["s"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in scored]) > 0.95
    assert odd_docs.select(model.score()("text").alias("s")).where("s between 0 and 1").count() == odd_docs.count()
    assert toxicity.train(no_docs, labels).bias < 0


def test_archives_of_both_versions_become_warc(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n<p>\r\n\r\nWARC/1.1 \xff</p>"
    about = {1: b"1 0 X\nURL IP-address Archive-date Content-type Archive-length\n", 2: b"2 0 X\nURL\n"}
    more = {1: b"", 2: b" 200 - - 0 f.arc"}
    (tmp_path / "arc").mkdir()
    for version in (1, 2):
        parts = [(b"filedesc://f.arc", b"1997", about[version]), (b"http://a.example/x y", b"1997010203040%d" % version, page), (b"dns:a.example", b"19970102030405", b"")]
        data = b"\n".join(b" ".join([url, b"1.2.3.4", date, b"text/html"]) + more[version] + b" %d\n" % len(body) + body for url, date, body in parts)
        (tmp_path / "arc" / f"{version}.arc").write_bytes(data)
        with pytest.raises(ValueError, match="ends within"):
            list(archives.arc_records(data[: len(data) - len(parts[2][0]) - 60]))
    archives.convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    found = archives.read_warc(spark, str(tmp_path / "warc")).collect()
    assert sorted(r["type"] for r in found) == ["resource"] * 2 + ["response", "revisit"] + ["warcinfo"] * 2
    kept, again = (next(r for r in found if r["type"] == kind) for kind in ("response", "revisit"))
    assert (kept["date"], bytes(kept["payload"]), kept["url"]) == ("1997-01-02T03:04:02Z", page.partition(b"\r\n\r\n")[2], "http://a.example/x y")
    assert again["refers_to"] == kept["record_id"] and again["payload_digest"] == kept["payload_digest"]


def test_pipeline_stages_take_effect(spark, odd_docs, tmp_path):
    asked = words(500, 30)
    spark.createDataFrame([(1, asked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    more = spark.createDataFrame([(600, f"{words(600, 50)} {asked}", "en", "s0")], DOCS)
    odd_docs.unionByName(more, allowMissingColumns=True).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*odd_docs.columns, "shard", "slot"]
    assert found.where("doc_id = 600 or text is null or text = ''").count() == 0
    assert found.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_revisits_are_found_in_two_readings_of_the_archives(spark):
    # Invented records: r0 to r5 are responses in pairs of equal payloads, r6 is no response.
    rows = [(f"r{n}", "response" if n < 6 else "resource", f"200{n}", f"digest {n // 2 % 3}", 10 * n) for n in range(7)]
    schema, read = "record_id string, type string, date string, payload_digest string, payload_bytes long", spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    records = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    found = {r["record_id"]: r["refers_to"] for r in archives.with_revisits(records, least_bytes=10).collect()}
    assert found == {"r0": None, "r1": None, "r2": "r3", "r3": None, "r4": "r5", "r5": None, "r6": None}
    assert read.value <= 2 * len(rows)
