"""Jobs on postings, probabilities and epoch logs that arrive as streams."""
