"""Training rows against plain Python and SQL, and the files of training lines."""

import os
from collections import Counter

from pyspark.sql import functions as F

from adrec.plans import training_rows as R
from adrec.plans.reports import sample_feature_crosses
from adrec.plans.samples import hourly_impression_samples, impression_label_join


def test_click_lines_hold_labels_and_features(spark, folder):
    got = {(r.request_id, r.campaign_id): r for r in R.click_training_lines(spark, folder).collect()}
    samples = {(r.request_id, r.campaign_id): r for r in hourly_impression_samples(spark, folder).collect() if r.ad_type in ("interstitial_video", "rewarded_video")}
    labels = {(r.request_id, int(r.campaign_id)): (r.click_label, r.install_label)
              for r in impression_label_join(spark, folder).where("campaign_id <> 'none'").collect()}
    crosses = {}
    for r in sample_feature_crosses(spark, folder).collect():
        crosses.setdefault((r.request_id, r.campaign_id), set()).add(r.feature)
    assert set(got) == set(samples) & set(labels) and len(got) > 100
    for key, r in got.items():
        single = {f"{n}={samples[key][n]}" for n in ("unit_id", "app_id", "ad_type", "platform", "country_code", "device_brand", "device_model") if samples[key][n] is not None}
        want = sorted(f.replace(" ", "\x03").replace(":", "\x04") + ":1" for f in single | crosses.get(key, set()))
        assert r.features == want and (r.click_label, r.install_label) == labels[key]
        assert r.line == " ".join([str(r.click_label), str(r.install_label), r.request_id, *want])


def files(path):
    return [open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-")]


def test_written_order_is_random_but_repeatable(spark, tmp_path):
    lines = spark.range(600).select(F.format_string("%04d", "id").alias("line"))
    R.write_shuffled(lines, f"{tmp_path}/a", files=3, seed=5)
    R.write_shuffled(lines.repartition(7).orderBy(F.desc("line")), f"{tmp_path}/b", files=3, seed=5)
    R.write_shuffled(lines, f"{tmp_path}/c", files=3, seed=6)
    a = files(f"{tmp_path}/a")
    assert a == files(f"{tmp_path}/b") != files(f"{tmp_path}/c")
    assert len(a) == 3 and all(150 < len(f.split()) < 250 for f in a)
    assert sorted(" ".join(a).split()) == [f"{i:04}" for i in range(600)]
    rising = sum(x < y for f in a for x, y in zip(f.split(), f.split()[1:]))
    assert 230 < rising < 370  # about half of all neighbours


def test_only_new_hours_are_written(spark, tmp_path):
    rows = spark.createDataFrame([("2026030101", "a"), ("2026030102", "b")], "log_hour string, line string")
    assert R.write_new_hours(rows, str(tmp_path)) == "2026030102"
    assert R.write_new_hours(rows, str(tmp_path)) is None
    later = rows.unionByName(spark.createDataFrame([("2026030103", "c")], "log_hour string, line string"))
    assert R.write_new_hours(later, str(tmp_path)) == "2026030103"
    assert sorted(os.listdir(tmp_path / "lines")) == ["2026030102", "2026030103"]
    assert "".join(files(tmp_path / "lines" / "2026030103")) == "c\n"


def test_history_rows(spark, folder):
    rows = R.history_training_rows(spark, folder).collect()
    seen, sequences = {}, {}
    for r in spark.read.parquet(f"{folder}/interactions.parquet").dropna(subset=["user_id", "item_id"]).orderBy("timestamp", "item_id").collect():
        sequences.setdefault(r.user_id, []).append(r.item_id)
        seen.setdefault(r.user_id, set()).add(r.item_id)
    items = set().union(*seen.values())
    found = Counter()
    for r in rows:
        s, p = sequences[r.user_id], r.position
        assert r.history == s[:p - 1][::-1][:50] and r.history_length == p - 1
        assert r.split == ("test" if p == len(s) else "train") and r.label == (r.draw == 0)
        assert r.item_id == s[p - 1] if r.draw == 0 else r.item_id in items - seen[r.user_id]
        found[r.user_id, p, r.draw] += 1
    want = {(u, p, d) for u, s in sequences.items() for p in range(2, len(s) + 1) for d in range(4 if p < len(s) and seen[u] != items else 1)}
    assert set(found) == want and max(found.values()) == 1


def test_histories_are_not_joined_to_the_draws(spark, folder):
    plan = R.history_training_rows(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    made = plan.index("AS history#")
    assert "Join" not in plan[:made] and "Union" not in plan[:made]


def test_attributes_are_numbered_by_first_appearance(spark, tmp_path):
    rows = [(2, "b", ["x", "y", "x"]), (1, "a", ["z", "", "y", None]), (3, "c", None), (4, "d", ["once"])]
    items = spark.createDataFrame(rows, "item_idx long, item_id string, genres array<string>")
    lists, dictionary = R.attribute_lists(items, min_count=1)
    assert sorted(tuple(r) for r in lists.collect()) == [
        (1, "a", ["z", "y"], [1, 2]), (2, "b", ["x", "y", "x"], [3, 2, 3]), (3, "c", [], []), (4, "d", ["once"], [4])]
    R.write_attribute_dictionary(dictionary, f"{tmp_path}/d")
    R.write_attribute_dictionary(dictionary, f"{tmp_path}/d")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/d").collect()) == [("once", 4, 1), ("x", 3, 2), ("y", 2, 2), ("z", 1, 1)]
    assert {tuple(r.attributes) for r in R.attribute_lists(items, min_count=2)[0].collect()} == {("y",), ("x", "y", "x"), ()}


def test_attribute_query_has_every_prepared_item(spark, folder):
    rows = R.item_attribute_lists(spark, folder).collect()
    assert sorted(r.item_idx for r in rows) == list(range(1, len(rows) + 1)) and any(r.attributes for r in rows)
