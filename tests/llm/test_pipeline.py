import pyarrow as pa
import pytest
import sentencepiece

import corpus_pipeline
from servicebay.llm.corpus import DOCUMENT_COLUMNS, read_table, tokenizer_file
from servicebay.llm.queries import PIECE_MODEL
from servicebay.llm.secret_scan import SecretScanner
from servicebay.sources.scratch import materialize
from tests.llm.brute_force import find_connected_components, split_words
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    sample,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records


def results_by_stage(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or docs.columns == list(DOCUMENT_COLUMNS)
        docs = materialize(stage(spark, with_conflicting_columns(docs), str(data_dir)))
        results.append(collect_records(docs))
    return results


def texts_of(rows):
    return [(row["doc_id"], row["text"]) for row in rows]


def test_each_stage_applies_its_transformation(spark, medium):
    *stage_results, tokens = results_by_stage(
        spark, read_table(spark, medium, "documents"), medium
    )
    non_toxic, deduped, redacted, mixed = map(texts_of, stage_results)

    labels = sample(medium, "labels", "doc_id", "toxic")
    outcomes = [(toxic, doc_id in dict(non_toxic)) for doc_id, toxic in labels]
    assert outcomes.count((1, False)) > 9 * outcomes.count((1, True))
    assert outcomes.count((0, True)) > 99 * outcomes.count((0, False))

    assert sorted(dict(deduped)) == sorted(
        set(find_connected_components(non_toxic, 80).values())
    )

    secrets = SecretScanner().scan(pa.array(dict(deduped).values()))
    assert set(deduped) - set(redacted) == {
        row for row, findings in zip(deduped, secrets) if findings
    }
    assert len(redacted) == len(deduped) and not any(
        SecretScanner().scan(pa.array(dict(redacted).values()))
    )

    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows) for rows in (redacted, mixed)
    )
    assert set(mixed) < set(redacted) and words_after == pytest.approx(
        words_before, rel=0.02
    )

    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_MODEL))
    )
    expected = [(doc_id, [1, *tokenizer.encode(text), 2]) for doc_id, text in mixed]
    assert_same_rows([(row["doc_id"], row["ids"]) for row in tokens], expected)
    assert_same_rows(corpus_pipeline.run(spark, str(medium)), tokens)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_each_stage_handles_edge_cases(spark, small, rows):
    *stage_results, tokens = results_by_stage(spark, documents(spark, rows), small)
    non_blank_rows = [row for row in set(rows) if split_words(row[1])]
    for result, expected in zip(
        stage_results, [rows, set(rows), set(rows), non_blank_rows]
    ):
        assert_same_rows(texts_of(result), expected)
    assert len(tokens) == len(non_blank_rows)
