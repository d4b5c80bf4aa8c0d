"""Layers for the developer map: countries, heatmap cells, regions and marker clusters."""
