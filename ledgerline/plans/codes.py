"""Business constants of the lending warehouse, gathered as overridable defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class PortfolioCodes:
    """Codes the portfolio report and its parts depend on."""

    # Approval flag value meaning "passed"; a NULL flag reads as 0.
    approved: int = 3
    # drawdown_no of an account's summary position row.
    summary_drawdown_no: int = -1
    # Drawdown status of a cancelled drawdown.
    cancelled_status: int = 0
    # Installment statuses, compared exactly.
    paid_status: str = "PAG"
    pending_status: str = "PEND"
    cancelled_installment: str = "CANC"
    # Collection scheme whose loans are flagged with the supplier label.
    supplier_scheme_id: int = 3
    supplier_label: str = "PROV"
    # Audit-log type of a credit-limit increase.
    limit_increase_log_type: int = 16
    # Line concepts of the aging sums.
    principal: tuple[int, ...] = (47,)
    interest: tuple[int, ...] = (48, 49)
    default_interest: tuple[int, ...] = (50, 51)
    informative_arrears: tuple[int, ...] = (141, 142)
    late_payment_fees: tuple[int, ...] = (204, 205)
    missed_payment_fees: tuple[int, ...] = (206, 207)
    # Catalogue codes resolved to ids at run time.
    frequency_concept: str = "CRE_CLV_FRE_PAG"
    funding_concept: str = "CRE_FTE_FDO"
    label_concept: str = "ETIQ_CRED"
    new_date_log: str = "CRE_FECHA_NUEVA"
    previous_date_log: str = "CRE_FECHA_ANTERIOR"
    active_drawdown: str = "ACT"


@dataclass(frozen=True)
class AllowanceCodes:
    """Codes and amounts of the weekly allowance."""

    bucket: str = "B1"
    lag_days: int = 10
    threshold: float = 80.0
    high_amount: int = 1500
    base_amount: int = 1250
    batch_user: int = 9


PORTFOLIO = PortfolioCodes()
ALLOWANCE = AllowanceCodes()
