from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    row_multiset,
    edge_case_documents,
    generate_text,
    sample,
    table,
)
from tests.support.compare import collect_rows
from tripmart.llm import queries
from tripmart.llm.quality import fit_quality_model, score_quality
from tripmart.llm.tables import read_table


def test_per_class_recall_is_high_on_held_out_documents(spark, sample_dir):
    labels = dict(sample(sample_dir, "labels", "doc_id", "quality"))
    rows = collect_rows(queries.quality_scores(spark, sample_dir))
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert len(rows) == len(sample(sample_dir, "documents", "doc_id"))
    for label in (0, 1):
        predictions = [
            row["predicted"] for row in held_out if labels[row["doc_id"]] == label
        ]
        assert predictions.count(label) >= 0.97 * len(predictions) > 5


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels = read_table(spark, sample_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    before, after = (
        dict(
            row_multiset(
                queries.quality_scores(spark, str(data_dir)), "doc_id", "score"
            ).keys()
        )
        for data_dir in (sample_dir, tmp_path)
    )
    assert after == pytest.approx(before)


def test_scores_match_gaussian_posterior_without_shrinkage(spark):
    rng = np.random.default_rng(4)
    classes = [rng.normal(0, [1, 2, 1], (150, 3)), rng.normal(1, [0.5, 1, 3], (250, 3))]
    points = np.vstack(classes)
    densities = []
    for samples in classes:
        covariance = np.cov(samples.T, bias=True)
        deviations = points - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        densities.append(
            len(samples) * np.exp(-distances / 2) / np.linalg.det(covariance) ** 0.5
        )
    features_df = spark.createDataFrame(
        enumerate(points.tolist()), ["doc_id", "statistics"]
    )
    labels = table(
        spark, "labels", [(doc_id, int(doc_id >= 150)) for doc_id in range(400)] * 2
    )
    model = fit_quality_model(features_df, labels, pooling=0, shrinkage=0)
    scores = (
        features_df.orderBy("doc_id")
        .select(model.score(F.col("statistics")))
        .toArrow()[0]
    )
    assert scores.to_numpy() == pytest.approx(densities[1] / sum(densities), abs=1e-4)


@pytest.mark.parametrize(
    ("labels", "constant"),
    [
        ([], 0.5),
        ([(1, 1), (2, 0), (2, 1), (None, 0), (900, None)], 2 / 3),
        ([(1, 1), (2, 0)], None),
    ],
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, labels, constant):
    rows = [(1, generate_text(1, 80)), (2, "BUY!! " * 80), *edge_case_documents()]
    actual = row_multiset(
        score_quality(table(spark, "documents", rows), table(spark, "labels", labels)),
        "*",
    )
    assert Counter(doc_id for doc_id, _ in actual.elements()) == Counter(
        row[0] for row in rows
    )
    assert all(0 <= score <= 1 and constant in (None, score) for _, score in actual)
    assert constant or dict(actual.keys())[1] > 0.5 > dict(actual.keys())[2]


def test_empty_input(spark):
    assert score_quality(
        table(spark, "documents", []), table(spark, "labels", [(1, 1)])
    ).isEmpty()
