"""Feature encoding and models. Fitted models can be persisted and used for both batch and streaming scoring."""
