from pyspark.sql import functions as F

from leadflow.llm import linking


def test_split_hot_keys_limits_skew_and_preserves_join_result(spark, no_broadcast):
    def make_skewed_df(count):
        return spark.range(count).selectExpr(
            "IF(id % 3 = 0, -1, id DIV 5) AS key", "id AS block"
        )

    def fingerprint_join(left_df, right_df):
        joined_df = left_df.join(right_df.withColumnRenamed("block", "partner"), "key")
        return joined_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("block", "partner"))
        ).first()

    input_dfs = make_skewed_df(24_000), make_skewed_df(15_000)
    split_dfs = linking.split_hot_keys(*input_dfs)
    assert fingerprint_join(*split_dfs) == fingerprint_join(*input_dfs)
    for df in split_dfs:
        assert (
            df.groupBy("key").count().agg(F.max("count")).first()[0]
            < 1.5 * linking.STRIP_ENTRIES
        )
