"""Data-set and sampling jobs against plain Python over the same tables."""

import math
from collections import Counter

import pytest

from adrec.plans import dataset
from adrec.plans.devices import install_training_samples


@pytest.fixture(scope="module")
def table(spark, folder):
    def read(name):
        return spark.read.parquet(f"{folder}/{name}.parquet").collect()
    return read


@pytest.fixture(scope="module")
def inter(table):
    return [r for r in table("interactions") if r.user_id is not None and r.item_id is not None]


def by_rating(r):
    return (r.rating is not None, r.rating or 0)


def test_prepared_data_follow_all_steps(spark, folder, table, inter):
    best = {}
    for r in inter:
        k = (r.user_id, r.item_id)
        if k not in best or (-r.timestamp, by_rating(r)) > (-best[k].timestamp, by_rating(best[k])):
            best[k] = r
    users, items = {r.user_id for r in table("user_profiles")}, {r.item_id for r in table("item_profiles")}
    left = [r for r in best.values() if r.rating is not None and 3 <= r.rating <= 5 and r.user_id in users and r.item_id in items]
    while True:
        u, i = Counter(r.user_id for r in left), Counter(r.item_id for r in left)
        kept = [r for r in left if u[r.user_id] >= 5 and i[r.item_id] >= 5]
        if len(kept) == len(left):
            break
        left = kept
    uid, iid = {}, {}
    for r in sorted(left, key=lambda r: (r.timestamp, r.user_id, r.item_id)):
        uid.setdefault(r.user_id, len(uid) + 1)
        iid.setdefault(r.item_id, len(iid) + 1)
    want = sorted((r.user_id, r.item_id, uid[r.user_id], iid[r.item_id], r.rating, r.timestamp) for r in left)
    assert sorted(tuple(r) for r in dataset.interaction_dataset_prep(spark, folder).collect()) == want and want


def test_written_data_set_is_replaced_by_a_second_run(spark, tmp_path):
    rows = spark.createDataFrame([("u", "i", 1, 1, 4.0, 1.0), ("u", "j", 1, 2, 4.0, 2.0)], "user_id string, item_id string, user_idx long, item_idx long, rating double, timestamp double")
    for _ in range(2):
        dataset.write_dataset(rows, str(tmp_path))
    sizes = {name: spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("interactions", "user_ids", "item_ids")}
    assert sizes == {"interactions": 2, "user_ids": 1, "item_ids": 2}


def test_matrix_holds_the_latest_rating(spark, folder, inter):
    ids = {(r.kind, r.token): r.id for r in dataset.remap_ids(spark, folder).collect()}
    latest = {}
    for r in sorted(inter, key=lambda r: (r.timestamp, by_rating(r))):
        latest[ids["user", r.user_id], ids["item", r.item_id]] = 1.0 if r.rating is None else r.rating
    assert {(r.user_idx, r.item_idx): r.value for r in dataset.interaction_matrix(spark, folder).collect()} == latest


def test_random_split_keeps_rows_and_shares(spark, folder, inter):
    rows = dataset.random_three_way_split(spark, folder).collect()
    assert Counter((r.user_id, r.item_id, r.timestamp) for r in rows) == Counter((r.user_id, r.item_id, r.timestamp) for r in inter)
    assert Counter(map(tuple, rows)) == Counter(map(tuple, dataset.random_three_way_split(spark, folder).collect()))
    count = Counter(r.split for r in rows)
    for split, share in (("train", 0.8), ("valid", 0.1), ("test", 0.1)):
        assert abs(count[split] / len(rows) - share) < 0.02


def test_installers_and_a_tenth_more_others(spark, folder, table):
    installs = {(r.request_id, r.campaign_id) for r in table("conversions") if r.event_type.lower() == "install"}
    known = [r for r in table("impressions") if r.dev_id.strip("0-")]
    positive = {r.dev_id for r in known if (r.request_id, r.campaign_id) in installs}
    others = {r.dev_id for r in known} - positive
    rows = install_training_samples(spark, folder).collect()
    assert {r.dev_id for r in rows if r.label == 1} == positive and len({r.dev_id for r in rows}) == len(rows)
    chosen = {r.dev_id for r in rows if r.label == 0}
    wanted = min(len(others), 10 * len(positive))
    assert chosen <= others and abs(len(chosen) - wanted) <= max(20, wanted / 10)


def test_core_filter_sends_the_removed_ids_to_the_rows(spark, monkeypatch):
    plans, small = [], spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    monkeypatch.setattr(dataset, "written", lambda df, write=dataset.written: plans.append(df._jdf.queryExecution().toString()) or write(df))
    rows = [(f"u{u}", f"i{i}", 1.0, 1.0) for u in range(6) for i in range(u + 1)]
    inter = spark.createDataFrame(rows, "user_id string, item_id string, rating double, timestamp double")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        kept = {(r.user_id, r.item_id) for r in dataset.kcore(inter, 3, None, 3, None).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert kept == {(f"u{u}", f"i{i}") for u in range(2, 6) for i in range(min(u + 1, 4))}
    joins = [p for p in plans if "Join" in p]
    assert joins and not any("SortMergeJoin" in p for p in joins)
