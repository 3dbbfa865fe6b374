"""Digit images: recognition and transfer learning to text."""

from plumbline.plans.digits.recognition import (
    digit_image_checks,
    digit_image_prepare,
    digit_recognition_job,
    digit_to_text_transfer_job,
)

__all__ = [
    "digit_image_checks",
    "digit_image_prepare",
    "digit_recognition_job",
    "digit_to_text_transfer_job",
]
