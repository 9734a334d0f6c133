"""Machine learning models. Training and scoring are separate functions, with the model persisted in between."""
