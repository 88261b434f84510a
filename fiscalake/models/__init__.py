"""Models trained on the fiscal records. Predictive models are trained on prior fiscal years only."""
