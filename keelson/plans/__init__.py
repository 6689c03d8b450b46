"""Multi-step jobs: the quality run and the gated warehouse build."""
