"""Models trained on the registries and on manually labelled candidate pairs."""
