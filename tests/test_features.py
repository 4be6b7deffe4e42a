"""How the feature table is put together."""

from compare import data_dir
from pricecraft.plans.inputs import JobInputs
from pricecraft.plans.pricing import build_features
from pricecraft.session import apply_job_conf


def _joins(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")


class CountedInputs(JobInputs):
    """Counts the joins and notes the input files of each table that is stored."""

    def keep(self, df):
        self.__dict__.setdefault("read", []).extend(df.inputFiles())
        self.__dict__.setdefault("joins", []).append(_joins(df))
        return super().keep(df)


def test_no_stored_step_of_the_features_takes_dozens_of_joins(spark):
    apply_job_conf(spark)
    inp = CountedInputs(spark, data_dir("sf0.001"))
    features = build_features(inp)
    assert 0 < max(*inp.joins, _joins(features)) <= 12


def test_the_features_read_the_price_history_once(spark):
    apply_job_conf(spark)
    inp = CountedInputs(spark, data_dir("sf0.001"))
    inp.store_feature_tables()
    assert sum("price_history" in file for file in inp.read) == 1
