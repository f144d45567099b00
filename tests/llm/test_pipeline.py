from corpus_pipeline import STAGES, run
from logsieve.llm.common import documents


def test_stages_keep_the_columns_of_documents(spark, tables_root, tokenizers_dir):
    folder = f"{tables_root}/sf0.001"
    docs = documents(spark, folder)
    columns = docs.columns
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    assert run(spark, folder).select("doc_id").distinct().count() > 100
