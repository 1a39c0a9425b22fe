"""Corpus operators against brute force on small made-up rows."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstar.llm import decontamination, fixity, jaccard, language, licenses, mixing, quality, sharding, substrings, templates
from clickstar.llm.viterbi import viterbi


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_shards_are_gapless_and_differ_by_one_row(spark, docs, none):
    many = spark.range(10_007).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    rows = sharding.assign_shards(many, ["doc_id"], shards=7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(10_007))
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(7)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    few = sharding.assign_shards(docs.unionByName(docs), ["doc_id", "text"], shards=4)
    assert few.columns == ["doc_id", "text", "source", "row", "shard", "slot"] and few.count() == 22
    assert sharding.assign_shards(none, ["doc_id"]).count() == 0


def test_only_rows_above_a_quota_leave_their_shard(spark):
    many = spark.range(20_000)
    owners = sharding.ring_owners(spark, 5).withColumnRenamed("shard", "owner")
    placed = sharding.assign_shards(many, ["id"], shards=5)
    joined = placed.withColumn("cell", F.shiftrightunsigned(F.xxhash64("id"), 64 - sharding.CELL_BITS)).join(owners, "cell").collect()
    above = sum(max(0, n - 4000) for n in Counter(r.owner for r in joined).values())
    assert sum(r.owner != r.shard for r in joined) == above


def test_mix_takes_whole_copies_near_the_targets(spark, docs, none):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, (F.col("id") % 3).cast("string")).alias("source"), (F.col("id") % 50 + 1).alias("n"))
    rows = mixing.copies(many, F.col("n"), ["doc_id"]).collect()
    assert len(rows) == 6000 and all(0 <= r.copies <= 3 for r in rows)
    total = sum(r.size for r in rows)
    for source, weight in (("1", 5), ("2", 2), (None, 1)):
        own = [r for r in rows if r.doc.source == source]
        assert own[0].target == pytest.approx(total * weight / 8)
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.02)
    assert mixing.mix(docs, ["doc_id"]).columns == docs.columns
    assert mixing.mix(none, ["doc_id"]).count() == 0


def test_long_documents_do_not_throw_a_source_off_its_target(spark):
    # Source a: one document with most of the words; b: three long ones; c: a hundred equal ones.
    sizes = [("a", 9000)] + [("a", 40)] * 100 + [("b", n) for n in (5000, 3000, 2500)] + [("b", 10)] * 400 + [("c", 200)] * 100 + [("c", 0)] * 3
    rows = mixing.copies(spark.createDataFrame([(i, *r) for i, r in enumerate(sizes)], "doc_id long, source string, n long"), F.col("n"), ["doc_id"]).collect()
    assert len(rows) == len(sizes) and all(0 <= r.copies <= 3 for r in rows)
    for source in "abc":
        own = [r for r in rows if r.doc.source == source]
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.03)


def test_a_full_source_shares_its_excess(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 290), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert targets["a"] == 30 and targets[None] == 0
    assert targets["b"] == pytest.approx(370 * 2 / 3) and targets["c"] == pytest.approx(370 / 3)


def test_licences_are_found_in_place(docs, none):
    found = {r.doc.doc_id: r for r in licenses.scan(docs).collect()}
    assert [(m.start, m.label) for m in found[10].named] == [(0, "mit"), (2, "mit")]
    assert found[4].named[0].start == 103 and found[4].noticed[0].share == 1.0
    assert found[6].n_words == found[5].n_words == 0 and not found[1].named and not found[1].noticed
    assert licenses.scan(none).count() == 0


def test_every_notice_of_a_file_is_found(spark):
    bsd = "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted"
    mit = "All rights reserved. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    rows = [(1, bsd), (2, mit), (3, f"{mit}\n{bsd}")] + [(i, "all rights reserved") for i in range(10, 20)]
    found = {r.doc.doc_id: [(m.start, m.label) for m in r.noticed] for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == [(0, "all-rights-reserved"), (3, "bsd")] and found[2] == [(0, "all-rights-reserved"), (3, "mit")]
    assert found[3] == [(0, "all-rights-reserved"), (3, "mit"), (23, "all-rights-reserved"), (26, "bsd")]


def test_licence_names_equal_brute_force(spark):
    texts = ["license MIT license", "mit mit license, Apache License apache", "GNU general public license; general public licenses", "license", "general general public license apache license"]
    for r in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        own = re.findall("[a-z]+", texts[r.doc.doc_id].lower())
        assert [(m.start, m.label) for m in r.named] == [(i, label) for i in range(len(own)) for name, label in licenses.NAMES.items() if own[i:i + len(name.split())] == name.split()]


def test_leaks_tolerate_changed_words(spark, docs, none):
    item = [f"Item{i}" for i in range(30)]
    changed = ["other" if i in (7, 19) else w for i, w in enumerate(item)]
    corpus = docs.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(20, " ".join(["x", "y", *changed, "z"])), (21, " ".join(item[:6])), (None, " ".join(item))], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item)), (3, "short one"), (4, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaks(corpus, benchmark).collect()}
    assert set(found) == {(20, 1), (None, 1)} and found[20, 1].place == 2 and found[20, 1].n_same == 28
    assert decontamination.without_leaks(corpus, benchmark).count() == corpus.count() - 2
    assert decontamination.leaks(none, benchmark).count() == 0 and decontamination.leaks(docs, benchmark.where("false")).count() == 0


def test_every_overlap_that_counts_holds_a_seed():
    for n in range(decontamination.SHORTEST, decontamination.STRETCH + 1):
        changes = n - -(-n * decontamination.AGREE // decontamination.STRETCH)
        for changed in combinations(range(n), changes):
            assert any(not {i + at for at in seed} & set(changed) for seed in decontamination.SEEDS for i in range(n - seed[-1]))


def test_short_items_leak_too(spark):
    nine, five = [f"nine{i}" for i in range(9)], [f"five{i}" for i in range(5)]
    rows = [(i, " ".join(["a", *("other" if k in (i, 8) else w for k, w in enumerate(nine)), "b"])) for i in range(8)]
    rows += [(20, " ".join(["a", *five, "b"])), (21, " ".join(["a", *five[:4], "b"])), (22, " ".join(nine[:6])), (23, "one"), (24, None)]
    benchmark = spark.createDataFrame([(1, " ".join(nine)), (2, " ".join(five)), (3, "one"), (4, "")], "item_id long, text string")
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.place, r.n_same) for r in found} == {*((i, 1, 1, 7) for i in range(8)), (20, 2, 1, 5), (23, 3, 0, 1)}


def test_groups_of_near_copies_equal_brute_force(docs, none):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs).collect()}
    assert found == {1: (98, 1), 2: (98, 1), 3: (99, 1), 4: (103, 4), 5: (0, 5), 6: (0, 6), 7: (0, 7), 8: (200, 8), 9: (1, 9), 10: (2, 10), 11: (78, 11)}
    assert sorted(r.doc_id for r in jaccard.one_of_each(docs).collect()) == [1, 4, 5, 6, 7, 8, 9, 10, 11]
    assert jaccard.similar_documents(none).count() == 0


def test_similar_sets_always_share_an_entry():
    rng = np.random.default_rng(1)
    for n in (10, 19, 20, 45, 160, 700):
        for _ in range(40):
            x = np.unique(rng.integers(0, 1 << 62, n).astype(np.uint64))
            frequent = np.sort(rng.permutation(x)[:rng.integers(0, len(x) + 1)])
            lost = jaccard._slack(len(x), 90)
            y = np.sort(rng.permutation(x)[lost:])
            assert np.intersect1d(jaccard.index_entries(x, frequent), jaccard.index_entries(y, frequent)).size


def test_one_more_word_links_short_documents(spark):
    short = " ".join(f"word{i}" for i in range(11))
    rows = spark.createDataFrame([(1, short), (2, short + " more"), (3, "word0 " * 3)], "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(rows).collect()} == {1: (9, 1), 2: (10, 1), 3: (1, 3)}


def test_near_copies_without_an_id_still_link(spark):
    base = " ".join(f"word{i}" for i in range(60))
    rows = spark.createDataFrame([(None, base), (None, base + " more"), (7, base + " other"), (7, "something else here")], "doc_id long, text string")
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.similar_documents(rows).collect()}
    assert found == {(None, 58, 7), (None, 59, 7), (7, 59, 7), (7, 1, 7)}


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    full = np.full(32_769, base[0])  # made up: one cell counted beyond what it can hold
    for x, y in [(base, base[:n]) for n in (0, 1, 200, 390, 400)] + [(full, full[:-1])]:
        odd = jaccard._parities(jaccard._shorts([x, y])).to_pylist()
        apart = sum(((odd[0][k] ^ odd[1][k]) & (1 << 64) - 1).bit_count() for k in odd[0])
        assert apart <= len(x) - len(y) and apart % 2 == (len(x) - len(y)) % 2


def test_repeated_passages_equal_brute_force(docs, none):
    seen, expected = set(), {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        own = words(r.text)
        covered = [False] * len(own)
        for i in range(len(own) - 19):
            if tuple(own[i:i + 20]) in seen:
                covered[i:i + 20] = [True] * 20
            seen.add(tuple(own[i:i + 20]))
        expected[r.doc_id] = (len(own), " ".join(w for w, gone in zip(own, covered) if not gone))
    assert {r.doc_id: (r.n_words, r.kept) for r in substrings.without_repeats(docs).collect()} == expected
    assert substrings.without_repeats(none).count() == 0


def test_best_path_equals_brute_force():
    from itertools import product

    rng = np.random.default_rng(2)
    scores, starts, moves = rng.normal(size=(9, 3)), np.array([0, 4, 4, 9]), rng.normal(size=(3, 3))
    found = viterbi(scores, starts, moves)
    for a, b in zip(starts, starts[1:]):
        value = lambda path: sum(scores[a + i, k] for i, k in enumerate(path)) + sum(moves[i, j] for i, j in zip(path, path[1:]))
        assert tuple(found[a:b]) == max(product(range(3), repeat=b - a), key=value)


def test_quality_counts_and_verdict(spark, docs, none):
    good = [" ".join(f"plain{i}" for i in range(k, k + 60)) for k in range(20)]
    bad = [" ".join(f"x{i}###" for i in range(k, k + 60)) for k in range(20)]
    field = quality.fit_field(good + bad, [True] * 20 + [False] * 20)
    rows = docs.select("doc_id", "text", F.lit(1).alias("kept")).unionByName(spark.createDataFrame([(30, bad[0], 1), (31, "a b c\n \na b c", 1)], "doc_id long, text string, kept int"))
    found = {r.doc.doc_id: r for r in quality.judge(rows, field).collect()}
    assert found[1].kept and not found[30].kept and not found[30].base_failed and found[30].n_symbols == 180
    assert (found[31].n_words, found[31].word_chars, found[31].n_dup_lines, found[31].n_repeat_words) == (6, 6, 1, 6)
    assert found[6].base_failed and found[6].n_words == 0 and not found[5].kept
    assert quality.judge(none.select("doc_id", "text"), quality.fit_field([], [])).count() == 0


def test_languages_of_mixed_text(spark, none):
    english, russian, french = "the thing that they think", "это было очень давно здесь", "une belle maison près de la forêt"
    model = language.learn([english, russian, french], ["en", "ru", "fr"])
    texts = [(1, " ".join([english] * 3 + [russian] * 2)), (2, "123 !"), (3, None), (4, french), (5, "")]
    found = {r.doc.doc_id: r for r in language.label_languages(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [(s.language, s.first, s.n_words) for s in found[1].spans] == [("en", 0, 15), ("ru", 15, 10)]
    assert found[1].language == "en" and found[1].share == 0.6 and found[4].language == "fr"
    assert all(found[i].language == "und" and found[i].share == 0 for i in (2, 3, 5))
    assert language.label_languages(none, model).count() == 0


def test_recurring_templates_go(spark, none):
    rows = [(i, f"own line {chr(97 + i)} {'xyz'[i % 3]}\nPage {i} of {i * 3} in this long report by {chr(97 + i)}\n") for i in range(12)] + [(50, None), (51, "")]
    found = {r.doc.doc_id: r for r in templates.without_templates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].kept == rows[i][1].split("\n")[0] + "\n" and found[i].n_dropped == 1 for i in range(12))
    assert found[50].kept is None and found[51].kept == "" and templates.without_templates(none).count() == 0


def test_lines_that_share_only_their_opening_stay(spark):
    verse = lambda i: "\n".join(["It was a " + " ".join(f"{w}{chr(97 + i)}" for w in ("fine", "day", "out")[:n]) for n in (1, 2, 3)] + [f"{i} {i * 7}", f"It was a good {chr(97 + i)}"])
    rows = [(i, f"{verse(i)}\n12 7 99\nAll prices in euro") for i in range(20)]
    found = templates.without_templates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc.doc_id: r.kept for r in found} == {i: verse(i) for i in range(20)}


def test_a_leaf_may_hold_several_templates(spark):
    names = [f"name{chr(97 + i)}" for i in range(20)]
    shoes, match, prose = "Read more about our new shoes from ", "Read more about last night's match by ", "Read more about "
    # Made-up lines: one template is as common as the other for ids under 100, and far more common after that.
    rows = [(i, f"{shoes if i % 2 else match}{names[i // 2 % 20]}") for i in range(40)]
    rows += [(100 + i, f"Seen {'at the old shop with' if i < 20 else 'at the big fair near'} {names[i % 20]}") for i in range(600)]
    rows += [(1000 + i, prose + " ".join(f"{w}{chr(97 + i)}" for w in "vwxyz")) for i in range(20)]
    # One document with many lines of a kind is no template.
    rows += [(2000, "\n".join(f"Call us now for one free {n}" for n in names))]
    found = {r.doc.doc_id: r.n_dropped for r in templates.without_templates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: int(i < 1000) for i, _ in rows}


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.range(600).select(F.col("id").alias("page_id"), F.lit("http://shop").alias("url"), F.repeat(F.lit("body "), F.col("id").cast("int")).alias("html"))
    damaged = pages.withColumn("html", F.when(F.col("page_id") == 77, F.replace("html", F.lit("b"), F.lit("c"))).otherwise(F.col("html")))
    master, copy = fixity.archive_index(pages, 2), fixity.archive_index(damaged, 2).where("page_id <> 300")
    assert {(r.page_id, r.fault) for r in fixity.audit(master, copy).collect()} == {(77, "changed"), (300, "missing")}
    assert fixity.audit(master, master).count() == 0 and fixity.audit(master.where("false"), copy.where("false")).count() == 0


def test_an_audit_matches_moved_records_by_page(spark):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("http://a/").alias("url"), F.repeat(F.lit("text "), (F.col("id") % 70).cast("int")).alias("html"))
    twice = pages.unionByName(pages.where("page_id in (5, 6)"))
    longer = twice.withColumn("html", F.when(F.col("page_id") == 77, F.concat("html", F.lit("x"))).otherwise(F.col("html")))
    master, copy = fixity.archive_index(twice, 2), fixity.archive_index(longer.where("page_id <> 300"), 2)
    assert sorted((r.page_id, r.fault) for r in fixity.audit(master, copy).collect()) == [(77, "changed"), (300, "missing")]
    once = fixity.archive_index(pages, 2)
    assert sorted((r.page_id, r.fault) for r in fixity.audit(once, master).collect()) == [(5, "extra"), (6, "extra")]
    assert sorted((r.page_id, r.fault) for r in fixity.audit(master, once).collect()) == [(5, "missing"), (6, "missing")]
