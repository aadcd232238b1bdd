"""Test recovery from executor loss, where tasks read both original and recomputed shuffle output."""

from collections import Counter

import pytest

from tests.llm.corpora import documents, generate_text
from threadflow.llm.packing import pack_documents
from threadflow.llm.substrings import remove_repeated_passages
from threadflow.llm.suffix_tree import score_texts, train_suffix_tree
from threadflow.llm.tokens import Tokenizer
from threadflow.workspace import stage

SMALL_BLOCK_BYTES = 1 << 14
OPERATORS = {
    "passages": lambda docs: remove_repeated_passages(
        docs, block_bytes=SMALL_BLOCK_BYTES
    ),
    "scores": lambda docs: score_texts(
        docs, train_suffix_tree(docs), SMALL_BLOCK_BYTES
    ),
    "packing": lambda docs: pack_documents(
        docs, Tokenizer(), block_bytes=SMALL_BLOCK_BYTES
    ),
}


class ShuffleOutputs:
    """Inspect and unregister the shuffle map outputs of a local session."""

    def __init__(self, spark):
        env = spark._jvm.org.apache.spark.SparkEnv.get()
        self._tracker = env.mapOutputTracker()
        self._place = env.blockManager().shuffleServerId()

    def outputs(self) -> dict[int, int]:
        """Return the number of available map outputs for each shuffle ID."""
        shuffle_ids = map(
            int, self._tracker.shuffleStatuses().keys().mkString(" ").split()
        )
        return {
            shuffle_id: self._tracker.getNumAvailableOutputs(shuffle_id)
            for shuffle_id in shuffle_ids
        }

    def lose_half(self, output_counts: dict[int, int]) -> None:
        for shuffle_id, n_tasks in output_counts.items():
            for map_index in range(0, n_tasks, 2):
                self._tracker.unregisterMapOutput(shuffle_id, map_index, self._place)


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_partial_shuffle_output_loss(spark, many_tasks, name):
    rows = [
        (n, f"{generate_text(n, 40)} {generate_text(f'shared {n % 7}', 20)}")
        for n in range(120)
    ]
    docs = stage(documents(spark, rows + rows[:10] + [(None, None)]).repartition(4))
    result = OPERATORS[name](docs)
    shuffles = ShuffleOutputs(spark)
    existing_outputs = shuffles.outputs()
    expected = Counter(map(repr, result.collect()))
    query_outputs = {
        shuffle_id: n_tasks
        for shuffle_id, n_tasks in shuffles.outputs().items()
        if shuffle_id not in existing_outputs
    }
    assert expected and max(query_outputs.values()) > 1

    shuffles.lose_half(query_outputs)
    remaining_outputs = shuffles.outputs()
    assert all(
        remaining_outputs[shuffle_id] == n_tasks // 2
        for shuffle_id, n_tasks in query_outputs.items()
    )
    assert Counter(map(repr, result.collect())) == expected
    recovered_outputs = shuffles.outputs()
    assert any(
        remaining_outputs[shuffle_id] < recovered_outputs[shuffle_id]
        for shuffle_id in query_outputs
    )
