"""End-to-end pipelines, from provider responses to a published and validated panel."""
