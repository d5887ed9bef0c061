"""Laws of the name and unit normalisation, checked on generated inputs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratebook.functions.text import unit_key
from ratebook.plans.intake import intake_clean
from tests.builders import intake_df

names = st.text(alphabet="abcdefgxyz0123456789. ", min_size=1, max_size=12).filter(lambda s: s.strip())
padding = st.text(alphabet=" \t", max_size=3)


@settings(max_examples=15, deadline=None)
@given(
    rows=st.lists(st.tuples(names, names, st.booleans()), min_size=1, max_size=6),
    pads=st.lists(st.tuples(padding, padding, st.booleans()), min_size=6, max_size=6),
)
def test_padding_and_aws_case_do_not_change_cleaned_pairs(spark, rows, pads):
    # Made-up machine names, some marked expired.
    plain = [
        {"sku_aws": aws.strip(), "sku_azure": azure.strip() + (" - Expired" if expired else "")}
        for aws, azure, expired in rows
    ]
    noisy = [
        {
            "sku_aws": f"{left}{r['sku_aws'].upper() if upper else r['sku_aws']}{right}",
            "sku_azure": f"{right}{r['sku_azure']}{left}",
        }
        for r, (left, right, upper) in zip(plain, pads)
    ]

    def result(rs):
        return sorted(map(tuple, intake_clean(intake_df(spark, rs)).collect()), key=repr)

    assert result(plain) == result(noisy)


@settings(max_examples=20, deadline=None)
@given(st.sampled_from(["GB-Mo", "GB-month", "gb mo", "GB/Month", "GB-Month", "Gb-mo"]))
def test_month_spellings_share_a_unit_key(spark, spelling):
    key = spark.range(1).select(unit_key(F.lit(spelling)).alias("k")).collect()[0].k
    assert key == "gbmo"
