"""Running, recording and comparing forecasting experiments."""
