"""Query plans: the star tables, the pipelines that load them, and the analyses over them."""
