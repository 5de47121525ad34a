"""Model frames, pooled regressions, evaluation, explanation and forecasting."""
