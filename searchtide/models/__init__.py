"""Models for forecasting, segmentation, nearest neighbours, classification, suggestions and topics."""
