"""Operations on text corpora: filtering, deduplication, mixing, tokenizing and sharding."""
