"""Prepare training data for language models: filter, deduplicate, decontaminate, mix, count, pack and shard.

Each module has an operator that takes and returns DataFrames, and a job that applies it to a data directory with the
tables ``documents``, ``labels``, ``benchmark`` and ``conversations``. The rest of the library does not depend on this
package.
"""

from tallyhouse.llm.chats import chat_transcripts
from tallyhouse.llm.classifier import quality_scores
from tallyhouse.llm.decontamination import benchmark_contamination
from tallyhouse.llm.jaccard import near_duplicate_groups
from tallyhouse.llm.manifest import dataset_audit, dataset_manifest
from tallyhouse.llm.mixing import source_mixture
from tallyhouse.llm.paragraphs import paragraph_dedup
from tallyhouse.llm.pieces import piece_round_trips
from tallyhouse.llm.quality_rules import quality_verdicts
from tallyhouse.llm.sharding import balanced_shards
from tallyhouse.llm.token_alignment import tokenizer_alignment, vocabulary_map
from tallyhouse.llm.token_counts import document_token_counts
from tallyhouse.llm.training_order import training_shards

__all__ = [
    "balanced_shards",
    "benchmark_contamination",
    "chat_transcripts",
    "dataset_audit",
    "dataset_manifest",
    "document_token_counts",
    "near_duplicate_groups",
    "paragraph_dedup",
    "piece_round_trips",
    "quality_scores",
    "quality_verdicts",
    "source_mixture",
    "tokenizer_alignment",
    "training_shards",
    "vocabulary_map",
]
