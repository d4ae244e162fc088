"""Document quality and fluency scoring."""
