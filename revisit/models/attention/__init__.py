"""An attention network over action histories (Zhou et al., KDD 2018)."""
