"""Models trained on the archive's historical data. Training and inference run on the executors."""
