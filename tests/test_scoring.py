from riskframe.sources.tables import read_table
from riskframe.streaming.scoring import save_forest, score_arrivals, score_arriving_applications


def test_arrivals_are_scored_once_across_stops(spark, sf001, tmp_path):
    save_forest(spark, sf001, f"{tmp_path}/model")
    new, history = read_table(spark, sf001, "application_test"), read_table(spark, sf001, "bureau")
    run = lambda: score_arrivals(spark, f"{tmp_path}/model", f"{tmp_path}/in", history, f"{tmp_path}/out", f"{tmp_path}/ck", files_per_batch=1)
    new.where("SK_ID_CURR % 3 = 0").repartition(2).write.parquet(f"{tmp_path}/in")
    first = run().collect()
    new.where("SK_ID_CURR % 3 > 0").write.mode("append").parquet(f"{tmp_path}/in")
    run()
    rows = run().collect()  # nothing new
    assert set(first) < set(rows) and sorted(r.SK_ID_CURR for r in rows) == sorted(r[0] for r in new.select("SK_ID_CURR").collect())
    assert all(None not in r and 0 <= r.score <= 1 and r.prediction == int(r.score > 0.5) for r in rows)
    assert sorted(rows) == sorted(score_arriving_applications(spark, sf001).collect())
