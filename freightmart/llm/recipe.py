"""Training corpus configuration shared by the standalone jobs and the pipeline."""

from pyspark.sql import DataFrame

from freightmart.llm.corpus import read_table
from freightmart.llm.mixing import MixPlan, plan_mix, round_robin_weights
from freightmart.llm.packing import Packing, pack_documents
from freightmart.llm.quality_model import classify_quality
from freightmart.llm.tokens import WordEncoder, get_tokenizer_path

# Weights assigned to sources round-robin, and the size of the mix relative to the corpus.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 1


def compute_quality_scores(documents: DataFrame, source: str) -> DataFrame:
    """Score documents using the labels at `source`. With no URLs, the site is (source, lang)."""
    labels = read_table(documents.sparkSession, source, "labels")
    return classify_quality(documents, labels, host="source", path="lang")


def plan_training_mix(documents: DataFrame) -> MixPlan:
    return plan_mix(
        documents, round_robin_weights(SOURCE_WEIGHTS), MIX_SCALE, MAX_EPOCHS
    )


def pack_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> Packing:
    encoder = WordEncoder(get_tokenizer_path(TOKENIZER, tokenizer_dir))
    return pack_documents(documents, encoder, SEPARATOR_ID)
