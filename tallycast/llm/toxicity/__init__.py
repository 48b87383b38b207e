"""Toxicity scoring with weak supervision."""

from tallycast.llm.toxicity.classifier import (
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)

__all__ = ["ToxicityModel", "fit_toxicity_model", "score_toxicity"]
