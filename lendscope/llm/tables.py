"""Corpus table schemas and their associated tokenizer files."""

import os

from lendscope.schemas import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})

EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}
)

CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

# Lossy: lowercases the text and drops whitespace.
WORD_TOKENIZER = "word_bpe_49k.json"

# Lossless: decoding reproduces the original text exactly.
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
