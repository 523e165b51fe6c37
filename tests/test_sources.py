from saleslake.sources import files, topic

def test_tsv_files_keep_text(spark, tmp_path):
    path = tmp_path / "sheet.tsv"
    path.write_text("id\tcity_code\tname\n1\t007\t\"q\n2\t\t x \n")
    rows = files.read_tsv_files(spark, str(path)).collect()
    assert [(r.id, r.city_code, r.name) for r in rows] == [("1", "007", '"q'), ("2", "", " x ")]

def test_starting_offsets_json(spark):
    saved = spark.createDataFrame([(0, 5), (3, 9)], "prt int, offset bigint")
    assert topic.starting_offsets_json(saved, "orders_raw") == '{"orders_raw":{"0":5,"3":9}}'
