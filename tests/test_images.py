"""Image decoding against a plain one, the growing vector store, and the classifier's laws."""

import os
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabwright.operators.images import IMAGES_AT_ONCE, centred_square, decode_bitmap, turn_images
from tabwright.plans import images
from tabwright.sources.tables import load


def bitmap(pixels, top_down=False):
    """A 24-bit file of rows of (blue, green, red), made up for the tests."""
    h, w = len(pixels), len(pixels[0])
    rows = [b"".join(bytes(p) for p in row) + b"\0" * (-3 * w % 4) for row in pixels]
    body = b"".join(rows if top_down else rows[::-1])
    return b"BM" + struct.pack("<IHHIIiiHHIIiiII", 54 + len(body), 0, 0, 54, 40, w, -h if top_down else h, 1, 24, 0, len(body), 0, 0, 0, 0) + body


def picture(h, w):
    return [[(10 * y, 7 * x, (x * y) % 256) for x in range(w)] for y in range(h)]


@pytest.mark.parametrize("h, w, n", [(5, 8, 4), (9, 6, 16), (1, 1, 3), (7, 7, 7)])
def test_pixels(h, w, n):
    source = picture(h, w)
    for top_down in (False, True):
        assert decode_bitmap(bitmap(source, top_down)).tolist() == [[list(p) for p in row] for row in source]
    s = min(h, w)
    top, left = (h - s) // 2, (w - s) // 2
    got = centred_square(np.array(source), n)
    for i in range(n):
        for j in range(n):
            y, x = (min(max((k + 0.5) * s / n - 0.5, 0), s - 1) for k in (i, j))
            y0, x0 = int(y), int(x)
            y1, x1 = min(y0 + 1, s - 1), min(x0 + 1, s - 1)
            for c in range(3):
                at = lambda a, b: source[top + a][left + b][c]
                row = lambda a: at(a, x0) * (1 - x + x0) + at(a, x1) * (x - x0)
                assert got[i, j, c] == pytest.approx(row(y0) * (1 - y + y0) + row(y1) * (y - y0))


def test_a_large_batch_is_prepared_in_small_pieces():
    n = 3 * IMAGES_AT_ONCE + 1
    files = pa.RecordBatch.from_pydict({"image_id": list(range(n)), "content": [bitmap(picture(2, 2)), b""] * (n // 2) + [b""] * (n % 2)})
    pieces = list(turn_images(iter([files]), ["image_id"], "pixels", np.ravel))
    assert [len(p) for p in pieces] == [IMAGES_AT_ONCE] * 3 + [1]
    rows = pa.Table.from_batches(pieces).to_pylist()
    assert [r["image_id"] for r in rows] == list(range(n))
    assert all((r["pixels"] is None) == (r["reason"] is not None) == (r["image_id"] % 2 == 1 or r["image_id"] == n - 1) for r in rows)


def test_class_folders(spark, tmp_path):
    for name in ("Cat/1.bmp", "cat/2.bmp", "dog/3.bmp", "dog/4.txt"):
        os.makedirs(tmp_path / name.split("/")[0], exist_ok=True)
        (tmp_path / name).write_bytes(bitmap(picture(3, 3)))
    files = images.read_labelled_files(spark, str(tmp_path), "*.bmp")
    assert sorted(r["label"] for r in files.collect()) == ["cat", "cat", "dog"]
    assert sorted(r["label"] for r in images.read_labelled_files(spark, str(tmp_path), per_label=1).collect()) == ["cat", "dog"]


def test_broken_files_are_set_aside(spark, tiny_dir, tmp_path):
    got = images.labelled_image_preparation(spark, tiny_dir, 16, str(tmp_path / "job"))
    aside = spark.read.parquet(str(tmp_path / "job" / "unreadable"))
    assert got.count() + aside.count() == load(spark, tiny_dir, "image_files").count()
    assert got.filter(F.size("pixels") != 3 * 16 * 16).isEmpty() and aside.filter("reason IS NULL").isEmpty()


def test_only_new_and_changed_files_are_run(spark, tmp_path):
    store = str(tmp_path / "store")
    file = lambda i, content: (i, bytearray(content))
    first = [file(1, bitmap(picture(4, 4))), file(2, bitmap(picture(5, 3))), file(3, b""), file(4, b"GIF"), file(5, bitmap(picture(9, 9))[:-4])]
    changed = [first[0], file(2, bitmap(picture(6, 6))), *first[2:], file(6, bitmap(picture(2, 2)))]
    model = lambda i: (i, 2, [float(k % 3 - i) for k in range(24)], [0.5, -1.0])
    models = lambda *ids: spark.createDataFrame([model(i) for i in ids], "model_id bigint, input_size int, weights array<double>, bias array<double>")
    table = lambda rows: spark.createDataFrame(rows, "image_id bigint, content binary")
    sizes = []
    for rows, ids in ((first, [1]), (first, [1]), (changed, [1]), (changed, [1, 2]), (changed, [2, 1])):
        images.append_vectors(table(rows), models(*ids), store)
        sizes.append(spark.read.parquet(store).count())
    assert sizes == [5, 5, 7, 13, 13]
    got = {r["image_id"]: r for r in images.vectors_of(table(changed), store, 2).collect()}
    assert [got[i]["reason"] for i in (3, 4, 5)] == ["empty file", "no bitmap", "cut off"]
    flat = (centred_square(np.array(picture(6, 6)), 2) - (103.939, 116.779, 123.68)).ravel()
    assert got[2]["vector"] == pytest.approx(np.maximum(np.array(model(2)[2]).reshape(2, 12) @ flat + [0.5, -1.0], 0))


def test_store_starts_with_older_vectors(spark, tiny_dir, tmp_path):
    store = str(tmp_path / "store")
    once = images.embedding_incremental(spark, tiny_dir, store).count()
    assert once > 0 and images.embedding_incremental(spark, tiny_dir, store).count() == once


def test_classes(spark, small_dir, tmp_path):
    data, job = os.path.join(os.path.dirname(small_dir), "sf0.1"), str(tmp_path / "job")
    got = images.image_class_transfer(spark, data, str(tmp_path / "store"), job).cache()
    outside = got.filter("split <> 'training'")
    most = outside.groupBy("label").count().agg(F.max("count")).first()[0]
    right = outside.filter("label = predicted").count()
    assert right > most and got.filter("probability IS NULL OR probability > 1").isEmpty()
    report = spark.read.parquet(os.path.join(job, "accuracy")).agg(F.sum(F.col("n") * F.col("accuracy"))).first()[0]
    assert report == pytest.approx(right)
    again = PipelineModel.load(os.path.join(job, "classifier")).transform(got.select("image_id", "label", "predicted", array_to_vector("vector").alias("features")).withColumnRenamed("predicted", "before"))
    assert again.filter("predicted <> before").isEmpty()


def test_one_class_and_no_images(spark, tmp_path):
    model = [(1, 2, [1.0] * 12, [0.0])]
    spark.createDataFrame(model, "model_id bigint, input_size int, weights array<double>, bias array<double>").write.parquet(str(tmp_path / "image_models.parquet"))
    schema = "image_id bigint, path string, modified_at timestamp, content binary"
    for name, rows in (("one", [(i, "images/Cat/x.bmp", None, bytearray(bitmap(picture(4, 4)))) for i in range(12)]), ("none", [])):
        data = tmp_path / name
        os.makedirs(data)
        os.symlink(tmp_path / "image_models.parquet", data / "image_models.parquet")
        spark.createDataFrame(rows, schema).write.parquet(str(data / "image_files.parquet"))
        assert {r["predicted"] for r in images.image_class_transfer(spark, str(data)).collect()} == ({"cat"} if rows else set())
