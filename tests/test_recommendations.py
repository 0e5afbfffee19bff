"""Recommendations: made-up raters with two opposite tastes."""

from tessera.plans.ratings import recommend_items


def _lines(spark, folder, ratings):
    rows, n = [], 0
    for item in sorted({i for _, i, _ in ratings}):
        rows.append(("a.txt", n := n + 1, f"{item}:"))
        rows += [("a.txt", n := n + 1, f"{u},{r},2005-01-01") for u, i, r in ratings if i == item]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{folder}/rating_lines.parquet")
    return str(folder)


def test_unrated_items_of_the_own_taste_come_first(spark, tmp_path):
    # even users like even items; each leaves out four items, but for user 0, who rated all but one
    ratings = [(u, i, 5 if u % 2 == i % 2 else 1) for u in range(60) for i in range(1, 21)
               if (i != 7 if u == 0 else (u // 2 + i // 2) % 5 != 0)]
    rows = recommend_items(spark, _lines(spark, tmp_path, ratings), k=3).collect()
    rated = {(u, i) for u, i, _ in ratings}
    by_user = {}
    for r in sorted(rows, key=lambda r: (r["user_id"], r["rank"])):
        by_user.setdefault(r["user_id"], []).append(r)
        assert (r["user_id"], r["item_id"]) not in rated
        assert r["test_rmse"] < r["mean_rmse"]
    assert len(by_user) == 60
    for user, own in by_user.items():
        assert [r["rank"] for r in own] == list(range(1, min(3, 20 - sum(u == user for u, _ in rated)) + 1))
        assert len({r["item_id"] for r in own}) == len(own)
        assert own == sorted(own, key=lambda r: -r["predicted"])
        if user:
            assert own[0]["item_id"] % 2 == user % 2
    assert [r["item_id"] for r in by_user[0]] == [7]


def test_ids_can_exceed_32_bits(spark, tmp_path):
    large = 3_000_000_000
    ratings = [(large + u, large + i, 5 if u % 2 == i % 2 else 1) for u in range(20) for i in range(1, 11) if (u + i) % 4]
    rows = recommend_items(spark, _lines(spark, tmp_path, ratings), k=2).collect()
    assert {r["user_id"] for r in rows} == {large + u for u in range(20)}
    assert not {(r["user_id"], r["item_id"]) for r in rows} & {(u, i) for u, i, _ in ratings}
