"""Tests that files stored in a table are unpacked in size-limited batches."""

from unittest import mock

from slotcast.sources.folders import READ_BYTES, unpack_files


def test_unpack_files_limits_arrow_batch_size(spark, tmp_path):
    file_size = READ_BYTES // 4
    files_df = spark.range(0, 24, 1, 1).selectExpr(
        "'train' AS split",
        "string(id) AS path",
        f"binary(lpad(string(id), {file_size})) AS content",
    )
    map_in_arrow = type(files_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 2 * READ_BYTES:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    with mock.patch.object(type(files_df), "mapInArrow", checked_map_in_arrow):
        unpack_files(files_df, str(tmp_path))
    for name in map(str, range(24)):
        assert (tmp_path / "split=train" / name).read_text() == name.rjust(file_size)
