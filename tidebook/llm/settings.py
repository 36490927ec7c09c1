"""Settings for the built-in corpus queries and the corpus pipeline."""

PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1

STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 2
# Flat token files are split into documents on this id, so it is the vocabulary's special token.
FLAT_END_ID = 50256

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
