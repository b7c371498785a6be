"""Models trained on the transcripts and the graph. Supervised models report held-out metrics."""
