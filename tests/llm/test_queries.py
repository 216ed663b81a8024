"""End-to-end tests of the operators and the pipeline on full corpus directories."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kerbline.llm import corpus, queries
from kerbline.sources.parquet import table_path
from kerbline.sources.scratch import materialize
from tests.helpers import assert_rows, read_pandas_table
from tests.llm import plain

TABLES = ("documents", "labels", "benchmark", "pages")


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return read_pandas_table(small_dir, "documents").set_index("doc_id").text.to_dict()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, small_dir) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        table = pq.read_table(table_path(small_dir, name))
        pq.write_table(table.slice(0, 0), table_path(data_dir, name))
    return data_dir


def join_labels(result_df, data_dir) -> pd.DataFrame:
    return result_df.toPandas().merge(read_pandas_table(data_dir, "labels"))


def find_contaminated_ids(texts: dict, data_dir: str) -> set[int]:
    benchmark_items = read_pandas_table(data_dir, "benchmark").text
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(item in (text or "") for item in benchmark_items)
    }


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.classify_quality, "quality"), (queries.score_toxicity, "toxic")],
)
def test_classifiers_predict_held_out_labels(spark, medium_dir, query, label):
    holdout = join_labels(query(spark, medium_dir), medium_dir).query("held_out")
    assert len(holdout) > 50 and holdout.score.between(0, 1).all()
    assert (holdout.predicted == holdout[label]).mean() > 0.95


def test_quality_rules_keep_high_quality_documents(spark, medium_dir):
    results = join_labels(queries.apply_quality_rules(spark, medium_dir), medium_dir)
    assert not results.kept[results.base_failed].any()
    assert (results.kept == results.quality)[~results.base_failed].mean() > 0.98


def test_remove_repeated_passages_matches_reference(spark, small_dir, texts):
    word_counts = {doc_id: len(plain.words(text)) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(retained_words),
            plain.sha256(" ".join(retained_words)),
        )
        for doc_id, retained_words in plain.deduplicate_words(texts.items(), 13).items()
    ]
    assert_rows(
        queries.remove_repeated_passages(spark, small_dir).drop("spans"), expected
    )


def test_find_near_duplicates_matches_reference(spark, small_dir, texts):
    expected = plain.duplicate_clusters(texts.items(), 2)
    assert_rows(queries.find_near_duplicates(spark, small_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.classify_quality,
        queries.filter_urls,
        queries.apply_quality_rules,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_each_stage_processes_previous_stage_output(spark, small_dir, tmp_path):
    documents = pq.read_table(table_path(small_dir, "documents"))
    edge_cases = [
        {"doc_id": -1},
        {"doc_id": -2, "text": ""},
        {"text": "no id"},
        documents.to_pylist()[1],
    ]
    edge_cases.append(
        {"doc_id": -3, "text": plain.generate_text(0, 30_000), "lang": "xx"}
    )
    documents = pa.concat_tables(
        [documents, pa.Table.from_pylist(edge_cases, documents.schema)]
    )
    documents = documents.append_column("score", documents["lang"])
    pq.write_table(documents, table_path(tmp_path, "documents"))

    docs_df, stage_outputs = corpus.read(spark, str(tmp_path), "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, small_dir))
        assert docs_df.columns[: documents.num_columns] == documents.column_names
        stage_outputs[name] = {
            row.doc_id: row.text
            for row in docs_df.where("doc_id IS NOT NULL").collect()
        }

    labels = read_pandas_table(small_dir, "labels")
    assert (labels.doc_id.isin(stage_outputs["toxicity"]) != labels.toxic).mean() > 0.9
    clusters = plain.duplicate_clusters(stage_outputs["toxicity"].items(), 5)
    assert stage_outputs["near_dedup"].keys() == {
        doc_id for doc_id, *_, is_retained in clusters if is_retained
    }
    contaminated_ids = find_contaminated_ids(stage_outputs["near_dedup"], small_dir)
    assert (
        contaminated_ids
        and stage_outputs["decontamination"].keys()
        == stage_outputs["near_dedup"].keys() - contaminated_ids
    )
    assert (
        stage_outputs["sharding"].keys()
        == stage_outputs["mixing"].keys()
        < stage_outputs["decontamination"].keys()
    )
    assert docs_df.select("shard", "slot").distinct().count() == docs_df.count()
