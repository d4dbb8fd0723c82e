"""The leak classifier: feature encoders, distributed boosting, model selection, bundles and diagnostics."""
