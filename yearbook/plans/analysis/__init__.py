"""Jobs for comparing entities and for modelling and forecasting their indicators."""
