"""Model fitting: MLlib estimators, a data-parallel dense neural network, and single-series models."""
