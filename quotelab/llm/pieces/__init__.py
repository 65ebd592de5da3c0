"""SentencePiece encoding with sampled segmentations, and decoding."""
