"""Production settings for the named queries and the corpus pipeline."""

import os

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.llm.bpe import Vocabulary
from cardlake.llm.mixing import MixConfig

MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
N_SHARDS = 40
RANK_FILE = "byte_bpe_50k.tiktoken"


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` env var."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}.")
    return Vocabulary.load(os.path.join(vocab_dir, RANK_FILE))


def token_digests() -> dict[str, Column]:
    """Return the token count and checksum columns used to verify `bpe.round_trip` output."""
    return {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
