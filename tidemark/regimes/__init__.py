"""Storage, training, selection and inference for Gaussian hidden Markov regime models."""
