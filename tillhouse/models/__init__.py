"""Models trained on order lines. Training and scoring both run on the executors."""
