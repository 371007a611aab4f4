"""Statistical models of pay, honours, scoring and injuries.

Predictive models are trained on rows before a cut-off and applied to rows at or after it, so
out-of-sample error can be measured directly from their output.
"""
