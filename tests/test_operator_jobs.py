"""Single-operator jobs against their SQL statements, and plan properties."""

import pytest

from tillroll.plans import operator_jobs as O
from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark

CASES = [
    (O.project_columns, O.PROJECT_COLUMNS_SQL),
    (O.rename_columns, O.RENAME_COLUMNS_SQL),
    (O.derive_column, O.DERIVE_COLUMN_SQL),
    (O.filter_equals, O.FILTER_EQUALS_SQL),
    (O.filter_date_range, O.FILTER_DATE_RANGE_SQL),
    (O.join_inner, O.JOIN_INNER_SQL),
    (O.join_left_outer, O.JOIN_LEFT_OUTER_SQL),
    (O.join_anti, O.JOIN_ANTI_SQL),
    (O.join_cross_filter, O.JOIN_CROSS_FILTER_SQL),
    (O.join_broadcast_star, O.JOIN_BROADCAST_STAR_SQL),
    (O.agg_sum_count, O.AGG_SUM_COUNT_SQL),
    (O.agg_composite_key, O.AGG_COMPOSITE_KEY_SQL),
    (O.agg_collect_group, O.AGG_COLLECT_GROUP_SQL),
    (O.agg_count_distinct, O.AGG_COUNT_DISTINCT_SQL),
    (O.agg_multi_stats, O.AGG_MULTI_STATS_SQL),
    (O.window_top_per_group, O.WINDOW_TOP_PER_GROUP_SQL),
    (O.sort_by_key, O.SORT_BY_KEY_SQL),
    (O.top_k_by_price, O.TOP_K_BY_PRICE_SQL),
    (O.distinct_rows, O.DISTINCT_ROWS_SQL),
    (O.math_arithmetic, O.MATH_ARITHMETIC_SQL),
    (O.case_when_threshold, O.CASE_WHEN_THRESHOLD_SQL),
    (O.string_regex_match, O.STRING_REGEX_MATCH_SQL),
    (O.string_split_fields, O.STRING_SPLIT_FIELDS_SQL),
    (O.cast_string_to_number, O.CAST_STRING_TO_NUMBER_SQL),
    (O.date_parse, O.DATE_PARSE_SQL),
    (O.struct_build, O.STRUCT_BUILD_SQL),
    (O.array_build_concat, O.ARRAY_BUILD_CONCAT_SQL),
    (O.array_explode, O.ARRAY_EXPLODE_SQL),
    (O.struct_get_field, O.STRUCT_GET_FIELD_SQL),
    (O.array_sum_size_union, O.ARRAY_SUM_SIZE_UNION_SQL),
    (O.classify_branded_devices, O.CLASSIFY_BRANDED_DEVICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_operator_job_matches_sql(spark, sample_dir, job, sql):
    expected = rows_of_duck(duck_connection(sample_dir), sql)
    assert expected
    assert_same_rows(rows_of_spark(job(spark, sample_dir)), expected)


def test_limit_rows_takes_n(spark, sf_small):
    assert O.limit_rows(spark, sf_small).count() == 20
    assert O.limit_rows(spark, sf_small, n=5).count() == 5


def test_sort_by_key_orders_rows(spark, sf_small):
    ids = [r["id"] for r in O.sort_by_key(spark, sf_small).collect()]
    assert ids == sorted(ids)
