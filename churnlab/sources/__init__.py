"""Reading, validating and landing event tables; the tweet adapter; synthetic generators."""
