"""Tail probabilities, quantiles and significance checks. Arguments and results are SQL expressions.

All evaluation happens in the JVM. Special functions come from Apache Commons Math, which ships with
Spark. A null or NaN argument yields null.
"""

from tillstats.functions.formulas import number, polynomial
from tillstats.settings import ALPHA

PERFECT_CORRELATION = 1 - 1e-12
# Above this ratio of error to model degrees of freedom, the argument of the beta function is too close
# to 1 for double precision, and the F distribution's chi-squared limit is more accurate.
_LIMITING_DOF_RATIO = 1e8

# Numerator and denominator coefficients, lowest power first, of the normal quantile's rational
# approximations for the centre, the tail and the far tail (Wichura 1988, algorithm AS 241).
_QUANTILE_CENTRE = (
    (
        3.3871328727963666,
        133.14166789178438,
        1971.5909503065514,
        13731.693765509461,
        45921.953931549871,
        67265.770927008701,
        33430.575583588128,
        2509.0809287301227,
    ),
    (
        1.0,
        42.313330701600911,
        687.18700749205791,
        5394.1960214247511,
        21213.794301586596,
        39307.895800092711,
        28729.085735721943,
        5226.4952788528546,
    ),
)
_QUANTILE_TAIL = (
    (
        1.4234371107496836,
        4.6303378461565453,
        5.7694972214606914,
        3.6478483247632046,
        1.2704582524523684,
        0.24178072517745061,
        0.022723844989269185,
        7.7454501427834141e-4,
    ),
    (
        1.0,
        2.0531916266377588,
        1.6763848301838038,
        0.6897673349851,
        0.14810397642748007,
        0.015198666563616457,
        5.4759380849953449e-4,
        1.0507500716444168e-9,
    ),
)
_QUANTILE_FAR_TAIL = (
    (
        6.6579046435011038,
        5.4637849111641144,
        1.7848265399172913,
        0.29656057182850489,
        0.026532189526576123,
        1.2426609473880784e-3,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588794,
        0.13692988092273581,
        0.014875361290850615,
        7.8686913114561326e-4,
        1.8463183175100547e-5,
        1.4215117583164459e-7,
        2.0442631033899398e-15,
    ),
)

# Numerator and denominator coefficients, lowest power first, of the normal tail (Hart 1968, approximation 5666).
_TAIL = (
    (
        220.206867912376,
        221.213596169931,
        112.079291497871,
        33.912866078383,
        6.37396220353165,
        0.700383064443688,
        0.0352624965998911,
    ),
    (
        440.413735824752,
        793.826512519948,
        637.333633378831,
        296.564248779674,
        86.7807322029461,
        16.064177579207,
        1.75566716318264,
        0.0883883476483184,
    ),
)


def _special_function_sql(class_name: str, method: str, *args: str) -> str:
    double_args = [f"double({arg})" for arg in args]
    call = f"java_method('org.apache.commons.math3.special.{class_name}', '{method}', {', '.join(double_args)})"
    return f"if(abs({' + '.join(double_args)}) < double('inf'), double({call}), NULL)"


def normal_tail(z: str) -> str:
    """Return the standard normal upper-tail probability at ``z``."""
    return f"({_special_function_sql('Erf', 'erfc', f'({z}) / sqrt(2)')} / 2)"


def normal_cdf(z: str, output_col: str) -> dict[str, str]:
    """Return ``derive`` expressions for the standard normal CDF at ``z``: ``output_col`` and two intermediate columns.

    Uses only arithmetic, so it is suitable for many rows. The absolute error is about 1e-15; for p-values, which
    need relative precision in the far tail, use :func:`normal_tail`.
    """
    distance_col = f"{output_col}_distance"
    tail_col = f"{output_col}_tail"
    numerator, denominator = (
        polynomial(distance_col, coefficients) for coefficients in _TAIL
    )
    return {
        distance_col: f"if(abs({z}) > 40, 40D, abs(double({z})))",
        tail_col: f"exp(-{distance_col} * {distance_col} / 2) * {numerator} / {denominator}",
        output_col: f"if({z} > 0, 1 - {tail_col}, {tail_col})",
    }


def chi_squared_tail(statistic: str, dof: str) -> str:
    """Return the chi-squared upper-tail probability at ``statistic``."""
    tail = _special_function_sql(
        "Gamma", "regularizedGammaQ", f"({dof}) / 2", f"({statistic}) / 2"
    )
    return f"if({dof} > 0, {tail}, NULL)"


def f_tail(statistic: str, model_dof: str, error_dof: str) -> str:
    """Return the upper-tail probability of the F distribution at ``statistic``."""
    dof1, dof2 = f"({model_dof})", f"({error_dof})"
    scaled = f"{dof1} * double({statistic})"
    beta_arg = f"try_divide({dof2}, {dof2} + {scaled})"
    exact_tail = _special_function_sql(
        "Beta", "regularizedBeta", beta_arg, f"{dof2} / 2", f"{dof1} / 2"
    )
    return f"""CASE WHEN {dof2} > {dof1} * {number(_LIMITING_DOF_RATIO)} THEN {chi_squared_tail(scaled, dof1)}
                    WHEN {dof2} > 0 AND {dof1} > 0 THEN {exact_tail} END"""


def student_two_sided(t: str, dof: str) -> str:
    """Return the two-sided p-value of ``t`` under Student's t distribution."""
    return f_tail(f"pow({t}, 2)", "1", dof)


def correlation_p(r: str, n: str) -> str:
    """Return the two-sided p-value of a correlation over ``n`` pairs, or 0 for a perfect correlation."""
    tail = f_tail(
        f"try_divide(pow({r}, 2) * ({n} - 2), 1 - pow({r}, 2))", "1", f"{n} - 2"
    )
    return f"if(abs({r}) BETWEEN {number(PERFECT_CORRELATION)} AND 1 AND {n} > 2, 0D, {tail})"


def kolmogorov_tail(x: str) -> str:
    """Return the upper-tail probability of Kolmogorov's limiting distribution at ``x``.

    Switches between the two classical series at ``x = 1``, so that five terms reach double precision.
    """
    small_x_series = " + ".join(
        f"exp(-pow({2 * k - 1} * pi() / ({x}), 2) / 8)" for k in range(1, 6)
    )
    large_x_series = " + ".join(
        f"{(-1) ** (k - 1)} * exp(-2 * pow({k} * ({x}), 2))" for k in range(1, 6)
    )
    return f"""CASE WHEN {x} <= 0 THEN 1D
                    WHEN {x} < 1 THEN 1 - sqrt(2 * pi()) / ({x}) * ({small_x_series})
                    ELSE nanvl(2 * ({large_x_series}), NULL) END"""


def normal_density(z: str) -> str:
    """Return the standard normal density at ``z``."""
    return f"(exp(-({z}) * ({z}) / 2) / sqrt(2 * pi()))"


def normal_quantile(p: str, output_col: str) -> dict[str, str]:
    """Return ``derive`` expressions for the standard normal quantile at ``p``.

    The expressions add ``output_col`` and two intermediate columns.
    """

    def build_rational_expr(x: str, coefficients: tuple) -> str:
        return f"{polynomial(x, coefficients[0])} / {polynomial(x, coefficients[1])}"

    offset_col = f"{output_col}_offset"
    depth_col = f"{output_col}_depth"
    return {
        offset_col: f"double({p}) - 0.5D",
        depth_col: f"sqrt(-ln(least(double({p}), 1 - double({p}))))",
        output_col: f"""CASE WHEN abs({offset_col}) <= 0.425D
                       THEN {offset_col} * {build_rational_expr(f"0.180625D - {offset_col} * {offset_col}", _QUANTILE_CENTRE)}
                       WHEN {depth_col} <= 5 THEN sign({offset_col}) * {build_rational_expr(f"{depth_col} - 1.6D", _QUANTILE_TAIL)}
                       ELSE sign({offset_col}) * {build_rational_expr(f"{depth_col} - 5D", _QUANTILE_FAR_TAIL)} END""",
    }


def is_significant(p_value: str = "p_value") -> str:
    """Return a predicate for a significant p-value; false if the p-value is missing."""
    return f"nvl({p_value} < {ALPHA}D, false)"


def holds(p_value: str = "p_value") -> str:
    """Return a predicate for failing to reject the null hypothesis; false if the p-value is missing."""
    return f"nvl(nanvl({p_value}, NULL) > {ALPHA}D, false)"
