"""Each query with reference SQL beside it returns exactly what DuckDB computes from that SQL."""

import os
from importlib import resources

import pytest

from quercus.plans import parcel_jobs as PJ
from quercus.plans import text_jobs as TJ
from quercus.plans import view_jobs as VJ

from helpers import duck, duck_rows, rows_of

JOBS = {
    "bin_parcel_weight": PJ.bin_parcel_weight,
    "duplicate_delivery_report": PJ.duplicate_delivery_report,
    "upsert_current_outcomes": PJ.upsert_current_outcomes,
    "outcome_conflicts": PJ.outcome_conflicts,
    "split_data_lines": TJ.split_data_lines,
    "ingest_data_lines_once": TJ.ingest_data_lines_once,
    "check_schema_text": TJ.check_schema_text,
    "parse_schema_text": TJ.parse_schema_text,
    "ingest_parcels": PJ.ingest_parcels,
    "build_parcel_training_view": PJ.build_parcel_training_view,
    "melt_parcel_features": PJ.melt_parcel_features,
    "encode_parcel_ordinals": PJ.encode_parcel_ordinals,
    "check_parcel_domains": PJ.check_parcel_domains,
    "densify_root_counts": PJ.densify_root_counts,
    "merge_shard_counts": PJ.merge_shard_counts,
    "collapse_weighted_rows": PJ.collapse_weighted_rows,
    "parcel_split_scores": PJ.parcel_split_scores,
    "value_class_entropy": PJ.value_class_entropy,
    "attribute_gain_by_month": PJ.attribute_gain_by_month,
    "derive_parcel_domains": PJ.derive_parcel_domains,
    "quarantine_bad_lines": TJ.quarantine_bad_lines,
    "check_line_domains": TJ.check_line_domains,
    "line_quality_summary": TJ.line_quality_summary,
    "class_entropy_per_dataset": TJ.class_entropy_per_dataset,
    "route_parcels_to_leaves": PJ.route_parcels_to_leaves,
    "predict_parcel_outcomes": PJ.predict_parcel_outcomes,
    "score_requests_with_tree": PJ.score_requests_with_tree,
    "confusion_matrix_parcels": PJ.confusion_matrix_parcels,
    "node_class_distribution": PJ.node_class_distribution,
    "node_majority_label": PJ.node_majority_label,
    "node_purity": PJ.node_purity,
    "leaf_rules": PJ.leaf_rules,
    "rank_doc_quality_attributes": VJ.rank_doc_quality_attributes,
    "best_doc_quality_attribute": VJ.best_doc_quality_attribute,
    "parcel_class_counts": PJ.parcel_class_counts,
}


def _sql_files():
    folder = resources.files("quercus.plans") / "sql"
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}


SQL = _sql_files()


def test_every_sql_file_has_a_job():
    assert set(SQL) <= set(JOBS), sorted(set(SQL) - set(JOBS))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    cols, expected = duck_rows(duck(base), SQL[name])
    got = JOBS[name](spark, base)
    assert got.columns == cols
    assert rows_of(got.collect(), cols) == rows_of(expected, cols)
