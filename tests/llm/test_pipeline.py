"""Packed sequences reflect the output of every pipeline stage. All texts and addresses are synthetic."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from reelchatter.scratch import materialize
from tests.llm.corpus import documents, edge_case_documents, random_text
from tests.support import collect_rows, table


def write_input_dir(spark, path, docs, labels):
    docs.write.parquet(f"{path}/documents.parquet")
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_packs_only_cleaned_deduplicated_and_redacted_text(spark, tmp_path, byte_bpe):
    clean_texts = [random_text(n, 80) for n in range(30)]
    texts = [f"{text}\nsubscribe to our newsletter" for text in clean_texts]
    texts += [random_text(100 + n, 80).replace(" ", "$$$ ") for n in range(15)]
    labels = [(n, int(n < 30)) for n in range(40)]
    texts += [
        clean_texts[0],
        f"{clean_texts[1]} one more",
        " ".join([random_text(200, 20)] * 4),
        "too short",
    ]
    texts += [f"{random_text(201, 80)} someone@example.com"]
    input_dir = write_input_dir(spark, tmp_path, documents(spark, texts), labels)

    corpus_pipeline.main([input_dir, f"{tmp_path}/shards", "--shards", "3"])
    token_ids_by_doc = defaultdict(list)
    for sequence in (
        spark.read.parquet(f"{tmp_path}/shards").orderBy("sequence_id").collect()
    ):
        ids = np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens]
        for doc_id, chunk in zip(sequence.doc_ids, np.split(ids, sequence.offsets[1:])):
            token_ids_by_doc[doc_id] += chunk.tolist()
    decoded = {
        doc_id: byte_bpe.tokenizer.decode(ids[:-1])
        for doc_id, ids in token_ids_by_doc.items()
    }
    assert decoded == {
        **dict(enumerate(clean_texts)),
        49: f"{random_text(201, 80)} [EMAIL]",
    }


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    docs = materialize(edge_case_documents(spark))
    input_dir = write_input_dir(spark, tmp_path, docs, [])
    *filters, (_, pack) = corpus_pipeline.STAGES
    results = [stage(spark, docs, input_dir) for _, stage in filters]
    assert all(result.dtypes == docs.dtypes for result in results)
    assert [len(collect_rows(result)) for result in results] == [12, 4, 10, 12]
    assert pack(spark, docs, input_dir).where("start = 0").count() == 12


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    input_dir = write_input_dir(spark, tmp_path, documents(spark, []), [])
    assert collect_rows(corpus_pipeline.run(spark, input_dir)) == []
