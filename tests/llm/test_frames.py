from cliptally.llm.frames import document_key, documents_by_key
from cliptally.sources.scratch import materialize
from tests.llm.corpus import edge_case_texts, texts
from tests.support import to_multiset, explain_plan


def test_join_with_materialized_keys_shuffles_each_side_once(spark):
    docs = texts(spark, edge_case_texts())
    keys = materialize(docs.select(document_key("text")), "keys").hint("merge")
    joined = documents_by_key(docs, document_key("text")).join(keys, "key", "left_semi")
    assert explain_plan(joined).count("Exchange") == 2
    assert to_multiset(joined.select("document.*")) == to_multiset(
        set(edge_case_texts())
    )
