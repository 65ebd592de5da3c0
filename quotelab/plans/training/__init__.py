"""Jobs for preparing rollout buffers and training the quoting networks."""
