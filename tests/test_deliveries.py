"""Test the intermediate data materialized while merging deliveries."""

from slotcast.operators import deliveries
from slotcast.schemas import TFM
from slotcast.session import materialize


def test_headers_and_rejected_files_are_not_materialized(spark, dataset, monkeypatch):
    materialized_dfs = []

    def materialize_spy(*args, **kwargs):
        materialized_dfs.append(materialize(*args, **kwargs))
        return materialized_dfs[-1]

    monkeypatch.setattr(deliveries, "materialize", materialize_spy)
    path = "KAAA_2024-01-01.TFM_track_data_set.csv"
    header = ",".join(TFM.header)
    # Synthetic input: one file has a record with too many fields; its newer version has an invalid header.
    csv_texts = [f"{header}\nkept,,,\nlong,,,,\n", "gufi,other\nlost,\n"]
    files_df = spark.createDataFrame(
        [
            (delivery_id, path, "train", csv_text)
            for delivery_id, csv_text in enumerate(csv_texts)
        ],
        "delivery_id bigint, file_path string, split string, csv_text string",
    )
    (merged_df,) = deliveries.merge_deliveries(dataset().landed(TFM), files_df).values()
    assert [row.gufi for row in merged_df.collect()] == ["kept"]
    assert "header" not in materialized_dfs[0].columns
    assert {row.delivery_id for row in materialized_dfs[0].collect()} == {0}
