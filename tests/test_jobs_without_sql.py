"""Jobs whose results are checked against brute-force computations or stated error bounds."""

import math

from conftest import duck, folder
from pyspark.sql import functions as F

from stratum.operators.incremental import latest_per_key
from stratum.plans import layers, reports, risk
from stratum.plans import reference_sql as R
from stratum.plans.layers import raw_logs, run_load_ts
from stratum.schemas import HOSTS
from stratum.sources.tables import read_raw


def test_hosts_as_of_is_the_latest_row_at_that_time(spark, data_root):
    path = folder(data_root, "odd")
    t = run_load_ts(spark, path, 36)
    got = reports.hosts_as_of(spark, path)
    expected = latest_per_key(read_raw(spark, path, HOSTS).where(F.col("created_at") <= F.lit(t)), "host_id")
    cols = expected.columns
    assert got.select(cols).exceptAll(expected).count() == 0 and expected.exceptAll(got.select(cols)).count() == 0
    assert got.where((F.col("valid_from") > F.lit(t)) | (F.col("valid_to") <= F.lit(t))).count() == 0


def test_approximate_aggregates_stay_within_their_bounds(spark, data_root):
    path = folder(data_root, "sf0.01")
    con = duck(path)
    exact = dict(con.execute(f"WITH {R.MART_CTE} SELECT city, count(DISTINCT listing_id) FROM mart GROUP BY city").fetchall())
    for r in reports.approx_listings_per_city(spark, path).collect():
        n = exact[r.city]
        assert (r.approx_listings == n) if n <= 20 else abs(r.approx_listings - n) <= 0.1 * n
    values = {}
    for country, v in con.execute(f"WITH {R.MART_CTE} SELECT country, total_booking_amount FROM mart WHERE total_booking_amount IS NOT NULL").fetchall():
        values.setdefault(country, []).append(v)
    for r in reports.approx_amount_quantiles(spark, path).collect():
        vs = sorted(values[r.country])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, "value must be present in the group"
            target = q * n
            assert min(ranks) - (0.01 * n + 1) <= target <= max(ranks) + (0.01 * n + 1)


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg[:: max(1, len(neg) // 2000)])
    return wins / (len(pos) * len(neg[:: max(1, len(neg) // 2000)]))


def test_risk_model_ranks_held_out_cancellations(spark, data_root):
    path = folder(data_root, "sf0.01")
    scored = risk.cancellation_risk_model(spark, path)
    raw = raw_logs(spark, path)
    feats = risk.booking_features(raw["bookings"], raw["listings"])
    t = run_load_ts(spark, path, 54)
    test = feats.where((F.col("created_at") > F.lit(t)) & F.col("label").isNotNull()).select("booking_id", "label")
    pairs = [(r.risk, int(r.label)) for r in scored.join(test, "booking_id").collect()]
    assert all(0.0 <= s <= 1.0 and not math.isnan(s) for s, _ in pairs)
    assert scored.count() == raw["bookings"].select("booking_id").distinct().count()
    assert _auc(pairs) >= 0.58


def test_layer_jobs_catch_up_to_the_rebuild(spark, data_root):
    path = folder(data_root, "odd")
    raw = read_raw(spark, path, HOSTS)
    got = layers.silver_hosts(spark, path)
    expected = duck(path).execute(R.SILVER_HOSTS).fetchall()
    assert got.count() == len(expected) == raw.select("host_id").distinct().count()
