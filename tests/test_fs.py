"""Paths as the file system of the cluster names them."""

from logsieve.sources import fs


def test_paths_name_their_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert fs.qualified(spark, "/work/a") == fs.qualified(spark, "file:///work/a") == "/work/a"
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://shared/")
    conf.set("fs.viewfs.mounttable.shared.link./work", "file:///tmp")
    try:
        assert fs.qualified(spark, "/work/a") == "viewfs://shared/work/a"
    finally:
        conf.set("fs.defaultFS", before)
