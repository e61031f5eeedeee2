"""Tree models: fitting, scoring, blending, evaluation and explanation."""
